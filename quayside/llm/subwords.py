"""Subword ids of whole texts by a tokenizer file, remembering words seen before.

Both kinds of tokenizer used here cut a text before a space that is followed by
another character than white space, and after a newline that is. What stands
between two such cuts is encoded by itself once and then looked up, which gives
the same ids as encoding the text as a whole. Where many texts are encoded, numpy
finds the distinct parts of all of them, so that only these are looked up.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from quayside.llm.words import SEGMENT, hashed, utf8

_SPACES = re.compile(r" (?=\s)| $")
_CUT = re.compile(r" (?=\S)")
#: Latin letters (but İ, whose lower case ends with a mark), then an ASCII character that is no letter: these never share a token.
_LETTERS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([\t-\r -@\[-`{-~].*)", re.S)
#: A word that begins a piece, with a space before it or not.
_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]++(?=[\t-\r -@\[-`{-~]|\Z)")
#: So many new words are encoded in one call, which takes half as long as a call for each.
TOGETHER = 256


def _letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to the letters of ``_LETTERS``."""
    after = np.append(data[1:], np.uint8(0))
    wide = (data >= 0xC3) & (data <= 0xC9)
    wide &= ~((data == 0xC3) & ((after == 0x97) | (after == 0xB7)) | (data == 0xC4) & (after == 0xB0) | (data == 0xC9) & (after >= 0x90))
    small = data | np.uint8(32)
    found = (small >= 97) & (small <= 122) | wide
    found[1:] |= wide[:-1]
    return found


def parts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut the bytes of texts that begin at ``offsets``, so that no token can cross: the start of each part.

    Texts are cut after letters, before a space and after a newline, as above.
    Where telling white space takes more than a byte or two, they are not.
    """
    letter, plain = _letters(data), (data > 32) & (data < 127)
    solid = plain | (data >= 0xC3) & ((data < 0xE1) | (data > 0xE3))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = letter[:-1] & ~letter[1:] & (data[1:] < 128)
    cut[:-2] |= (data[:-1] == 32) & solid[1:]
    cut[2:-1] |= (plain | letter)[:-2] & (data[1:-1] == 10) & solid[2:]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


def spread(found: list[bytes], numbers: np.ndarray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a sequence of words or parts, given by their numbers in ``found``, and where each one's begin and end."""
    size = np.fromiter(map(len, found), np.int64, len(found)) // kind.itemsize
    own = size[numbers]
    ends = np.concatenate([[0], np.cumsum(own)])
    at = np.repeat((np.cumsum(size) - size)[numbers] - ends[:-1], own)
    at += np.arange(ends[-1])
    return np.frombuffer(b"".join(found), kind)[at], ends


class Subwords:
    """Encodes texts; ``remembered`` bounds how many pieces of text are kept with their ids."""

    def __init__(self, path: str, remembered: int = 600_000):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            self._tokenizer = Tokenizer.from_str(file.read())
        self._tokenizer.encode_special_tokens = True
        self.vocabulary = self._tokenizer.get_vocab_size()
        self.type = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        self.bytes_per_id = self.type.itemsize
        self._known: dict[str, bytes] = {}
        self._remembered = remembered

    def _piece(self, piece: str) -> bytes:
        found = self._known.get(piece)
        if found is not None:
            return found
        at = piece.rfind("\n") + 1
        if 0 < at < len(piece) and not piece[at].isspace() and not piece[:at - 1][-1:].isspace():
            found = self._piece(piece[:at]) + self._piece(piece[at:])
        elif parts := _LETTERS.fullmatch(piece):
            found = self._piece(parts[1]) + self._piece(parts[2])
        else:
            found = np.array(self._tokenizer.encode(piece, add_special_tokens=False).ids, self.type).tobytes()
        if len(piece) <= 64:
            self._known[piece] = found
        return found

    def _learn(self, pieces: list[str]) -> None:
        """Encode the first words of new pieces, many of them as one text, and remember their ids."""
        found = {m[0] for m in map(_WORD.match, pieces) if m}
        new = [w for w in found if len(w) <= 64 and w not in self._known]
        # Words without a space before them are kept apart by newlines, which may have ids of their own.
        for words, between in (([w for w in new if w[0] == " "], ""), ([w for w in new if w[0] != " "], "\n")):
            for i in range(0, len(words), TOGETHER):
                self._learn_together(words[i:i + TOGETHER], between)

    def _learn_together(self, words: list[str], between: str) -> None:
        coded = self._tokenizer.encode(between.join(words), add_special_tokens=False)
        ids, word = np.array(coded.ids, self.type), np.array(coded.word_ids, np.int64)
        edges = np.append(np.flatnonzero(np.diff(word, prepend=-1)), len(ids))
        step = 2 if between and len(edges) == 2 * len(words) else 1
        start, end = edges[:-1:step].tolist(), edges[1::step].tolist()
        if len(start) == len(words):  # else each is encoded by itself when it is looked up
            data, size = ids.tobytes(), self.bytes_per_id
            self._known.update((w, data[a * size:b * size]) for w, a, b in zip(words, start, end, strict=True))

    def pieces(self, text: str) -> list[str]:
        """Cut a text where no token can cross."""
        parts = _CUT.split(text) if _SPACES.search(text) else text.split(" ")
        return [parts[0], *[" " + x for x in parts[1:]]] if text else []

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of a text, as unsigned integers; none for null or an empty text."""
        return np.frombuffer(b"".join(self.encode_words(self.pieces(text or ""))), self.type)

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """All ids of each of many texts, as ``encode`` gives them."""
        data, offsets = utf8(texts)
        if not len(data):
            return [np.zeros(0, self.type)] * len(texts)
        start = parts(data, offsets)
        end, hashes, at = np.append(start[1:], len(data)), [], 0
        while at < len(start):
            to = max(at + 1, int(np.searchsorted(end, start[at] + SEGMENT, "right")))
            low = start[at]
            hashes.append(hashed(data[low:end[to - 1]], start[at:to] - low, end[at:to] - low))
            at = to
        distinct, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
        one = np.zeros(len(distinct), np.int64)
        one[numbers] = np.arange(len(start))  # any place of each
        whole = data.tobytes()
        found = self.encode_words([whole[a:b].decode() for a, b in zip(start[one].tolist(), end[one].tolist(), strict=True)])
        ids, ends = spread(found, numbers, self.type)
        first = ends[np.searchsorted(start, offsets)]
        return [ids[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]

    def encode_words(self, pieces: list[str]) -> list[bytes]:
        """The ids of each of several words or pieces, as the bytes of unsigned integers."""
        if len(self._known) > self._remembered:
            self._known.clear()
        found = list(map(self._known.get, pieces))
        if None not in found:
            return found
        self._learn([p for p, f in zip(pieces, found, strict=True) if f is None])
        return [self._piece(p) if f is None else f for p, f in zip(pieces, found, strict=True)]


@lru_cache(maxsize=2)
def subwords(path: str) -> Subwords:
    """The encoder of a tokenizer file, one for each Python worker."""
    return Subwords(path)
