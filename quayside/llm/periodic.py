"""Find stretches of words that repeat with a period, and keep each period once.

A stretch of period q that is long enough has runs of k words that come again q
words later. Such runs of words are indexed, each is paired with its next
occurrence in the same text, and the pair is extended along its diagonal, that
is, at the same distance, for as long as the words agree. A table of how far
each distance is covered keeps other pairs of the same stretch from being
extended again.

The indexed length k doubles from one pass to the next, and each pass takes the
distances from k / 2 to k. A run of k words can't come again within less than
the period of its stretch when k is not below that period, so the next
occurrence is the only one that has to be looked at, even in a text that is one
word a million times.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.words import slices

#: A stretch counts from this many words and periods on.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words that a stretch of any period up to this number shares with itself, one period on:
#: the least of max(LEAST_WORDS, LEAST_PERIODS * q) - q.
FIRST_GRAM = 16


def repeats(words: np.ndarray, ends: np.ndarray):
    """Pairs (i, j, k): k words from i on come next at j, in the same text, with k / 2 < j - i <= k.

    ``words`` numbers the words of all texts, one after another, and ``ends``
    tells for each word where its text ends. Gives arrays i and j for each k.
    """
    size, k = len(words), 1
    rank, at = words.astype(np.int64), np.arange(size)
    while len(at):
        at = at[at + 2 * k <= ends[at]]
        at = at[rank[at + k] >= 0]
        key = rank[at] * size + rank[at + k]
        order = np.argsort(key, kind="stable")
        at, key, k = at[order], key[order], 2 * k
        again = (key[1:] == key[:-1]) & (ends[at[1:]] == ends[at[:-1]])
        i, j = at[:-1][again], at[1:][again]
        if k >= FIRST_GRAM:
            near = (j - i <= k) & ((j - i > k // 2) | (k == FIRST_GRAM))
            yield i[near], j[near], k
        # Longer runs can only come again where this one does, in the same text.
        keep = np.zeros(len(at), bool)
        keep[1:] |= again
        keep[:-1] |= again
        rank = np.full(size, -1)
        rank[at[keep]] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])[keep] if len(at) else 0
        at = np.sort(at[keep])


def _agree(words: np.ndarray, i: int, j: int, end: int) -> int:
    """How many words from i and from j on agree; j is the later one and stops at ``end``."""
    start, step = j, 64
    while j < end:
        to = min(j + step, end)
        differ = np.flatnonzero(words[j:to] != words[j - start + i:to - start + i])
        if len(differ):
            return j + int(differ[0]) - start
        j, step = to, step * 2
    return end - start


def runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All stretches (start, length, period) by start and period; each text's words stand together."""
    found = []
    for first, again, k in repeats(words, ends):
        order = np.argsort(first)
        covered: dict[int, int] = {}
        for i, j in zip(first[order].tolist(), again[order].tolist(), strict=True):
            period = j - i
            if i < covered.get(period, 0):
                continue
            # Words before i can't agree, or the pair before this one would have covered it.
            shared = k + _agree(words, i + k, j + k, int(ends[i]))
            covered[period] = i + shared
            if shared + period >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found.append((i, shared + period, period))
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def collapsed(docs: DataFrame) -> DataFrame:
    """Every row of (doc_id, text) with its periodic stretches, and its words without the repeats.

    Words are what white space (space, tab, newline, vertical tab, form feed,
    carriage return) separates, numbered from 0. A stretch has at least 24 words
    and three times its smallest period, and can't be extended. Returns doc_id,
    runs as an array of (start, length, period), and text: the words joined by
    one space, where each stretch keeps its first period only, unless another
    stretch drops that, too. A null text counts as empty. Repeated rows and rows
    without a doc_id each come back as they are; other columns are ignored.
    """
    def run(batches):
        for batch in (part for b in batches for part in slices(b, "text")):
            texts = [(t or b"").split() for t in batch["text"].cast(pa.binary()).to_pylist()]
            sizes = np.array([len(t) for t in texts])
            last = np.cumsum(sizes)
            numbers = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy()
            found = runs(numbers, np.repeat(last, sizes))
            of = np.searchsorted(last, found[:, 0], "right")
            per_text = np.searchsorted(of, np.arange(len(texts) + 1))
            for n in np.unique(of):
                own = found[per_text[n]:per_text[n + 1]]
                own[:, 0] -= last[n] - sizes[n]
                keep = np.ones(sizes[n], bool)
                for start, length, period in own.tolist():
                    keep[start + period:start + length] = False
                texts[n] = [texts[n][i] for i in np.flatnonzero(keep)]
            stretches = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(3)], ["start", "length", "period"])
            kept = pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string(), safe=False)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), stretches), kept],
                ["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")
