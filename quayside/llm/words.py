"""Hashes of words and word shingles for whole batches of texts, in numpy.

A word is a longest run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return; A-Z count as a-z. Equal words have equal 64-bit
hashes wherever they stand, so texts can be compared, counted and looked up
without making a Python string for each word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: An odd multiplier and its inverse modulo 2**64: word hashes are polynomials in it.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Texts are hashed in segments of about this many bytes, which fit the processor's cache.
SEGMENT = 1 << 18
_POWERS: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, SEGMENT + 1)
        _POWERS[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]))
                      for b in (_BASE, _INVERSE)]
    return _POWERS[0][:n], _POWERS[1][:n]


def hashed(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of stretches of some bytes; equal stretches have equal ones."""
    power, inverse = _powers(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1])])
    return mix((total[end] - total[start]) * inverse[start])


@dataclass
class Words:
    """The words of several texts in order: text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    #: Where each word starts and ends in ``data``, the UTF-8 bytes of all texts.
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text(self, i: int) -> str:
        """Word i as it stands in its text, but with A-Z in lower case."""
        return bytes(self.data[self.start[i]:self.end[i]]).lower().decode("utf-8", "replace")


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def _is_space(b: np.ndarray) -> np.ndarray:
    return (b == 32) | ((b >= 9) & (b <= 13))


def _segments(data: np.ndarray, offsets: np.ndarray):
    """Cut the bytes between texts or, in texts longer than a segment, at white space."""
    at, total = 0, len(data)
    while at < total:
        to = at + SEGMENT
        if to >= total:
            to = total
        else:
            before = offsets[np.searchsorted(offsets, to, "right") - 1]
            if before > at:
                to = int(before)
            else:
                limit = int(offsets[np.searchsorted(offsets, to, "right")])
                while to < limit:
                    space = np.flatnonzero(_is_space(data[to:min(to + 4096, limit)]))
                    if len(space):
                        to += int(space[0])
                        break
                    to = min(to + 4096, limit)
        yield at, to
        at = to


def words(texts: pa.Array) -> Words:
    """Hash every word of every text."""
    data, offsets = utf8(texts)
    hashes, starts, ends = [], [], []
    for lo, hi in _segments(data, offsets):
        b = data[lo:hi]
        b = b + ((b >= 65) & (b <= 90)).view(np.uint8) * np.uint8(32)
        word = ~_is_space(b)
        cuts = offsets[np.searchsorted(offsets, lo, "right"):np.searchsorted(offsets, hi, "left")] - lo
        before = np.concatenate([[False], word[:-1]])
        before[cuts] = False
        after = np.concatenate([word[1:], [False]])
        after[cuts - 1] = False
        start, end = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
        hashes.append(hashed(b, start, end))
        starts.append(start + lo)
        ends.append(end + lo)
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data)
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(start, offsets), start, np.concatenate(ends), data)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, in order, and where each text's begin.

    A text with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    n = w.counts()
    per = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(per)])
    full = n >= size
    out = np.empty(first[-1], np.uint64)
    if full.any():
        runs = np.zeros(max(len(w.hashes) - size + 1, 0), np.uint64)
        for j in range(size):
            runs = runs * np.uint64(_BASE) + w.hashes[j:j + len(runs)]
        at = np.repeat((w.first[:-1] - first[:-1])[full], per[full])
        places = np.arange(first[-1])[np.repeat(full, per)]
        out[places] = mix(runs[at + places])
    for i in np.flatnonzero((n > 0) & ~full):
        h = int(n[i])
        for x in w.hashes[w.first[i]:w.first[i + 1]]:
            h = (h * _INVERSE + int(x)) % (1 << 64)
        out[first[i]] = mix(np.array([h], np.uint64))[0]
    return out, first


def slices(batch: pa.RecordBatch, column: str, size: int = 4 << 20):
    """Parts of a batch with at most ``size`` bytes in a text column each, or one longer text."""
    _, offsets = utf8(batch[column])
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
