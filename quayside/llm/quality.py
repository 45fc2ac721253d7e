"""Document quality from its lines, with a conditional random field over the lines.

Every line is either good or bad. The field weighs what the line and its two
neighbours look like (shares of capitals, digits, symbols and so on, length,
repetition) and how likely good and bad lines follow one another. Forward and
backward passes give each line's chance of being good; their mean, weighted by
line length, becomes the document's score.

Only documents have labels. The lines of good documents are taken as good. Those
of bad documents start as bad, and after a first fit the ones that look good to
the model are relabelled, since bad documents have good lines too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import slices, utf8, words

#: Byte classes: capital, small, digit, white space, full stop and comma, pipe, other ASCII, beyond ASCII.
_CLASS = np.full(256, 6, np.uint8)
for _of, _bytes in enumerate([range(65, 91), range(97, 123), range(48, 58), [*range(9, 14), 32], [44, 46], [124]]):
    _CLASS[list(_bytes)] = _of
_CLASS[128:] = 7
OWN = 12
FEATURES = 3 * OWN + 1


@dataclass
class Lines:
    """Features of all lines of several texts: text i has lines first[i] to first[i + 1]."""

    features: np.ndarray
    weight: np.ndarray
    first: np.ndarray


def lines(texts: pa.Array) -> Lines:
    """Features of each line; a text has one line more than it has newlines."""
    data, offsets = utf8(texts)
    breaks = np.flatnonzero(data == 10) + 1
    # A line starts with each text and after each newline, also one that ends a text.
    start = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
    first = np.concatenate([[0], np.searchsorted(breaks, offsets[1:], "right") + np.arange(1, len(offsets))])
    length = np.diff(np.append(start, len(data)))
    counts = np.zeros((len(start), 8))
    for at in range(0, len(start), 4096):
        own = length[at:at + 4096]
        part = data[start[at]:start[at] + own.sum()]
        ids = np.repeat(np.arange(len(own), dtype=np.int32) * 8, own) + _CLASS[part]
        counts[at:at + 4096] = np.bincount(ids, minlength=8 * len(own)).reshape(-1, 8)
    w = words(texts)
    from_word = np.searchsorted(w.start, np.append(start, len(data)))
    n_words = np.diff(from_word)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.hashes)])
    same = total[from_word[1:]] - total[from_word[:-1]]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    order = np.lexsort((same, text))
    again = np.zeros(len(start))
    again[order[1:]] = ((same[order[1:]] == same[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
                        & (n_words[order[1:]] > 0))
    # Words that stand twice in a row, by line.
    twice = np.concatenate([[0], np.cumsum(np.append(w.hashes[1:] == w.hashes[:-1], False))])
    twice = twice[np.maximum(from_word[1:] - 1, from_word[:-1])] - twice[from_word[:-1]]
    share = counts / np.maximum(length, 1)[:, None]
    own = np.column_stack([share * 4, np.log1p(length) / 4, length / np.maximum(n_words, 1) / 8,
                           again, 4 * twice / np.maximum(n_words, 1)])
    own[:, 9] = np.minimum(own[:, 9], 4)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return Lines(np.column_stack([own, before, after, np.ones(len(own))]), length + 1.0, first)


@dataclass
class Field:
    """Weights of a line being good, and scores of one state (bad, good) following another."""

    weights: np.ndarray
    follow: np.ndarray
    slope: float = 1.0
    middle: float = 0.5

    def marginals(self, x: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Each line's chance of being good; the expected number of times each state follows each."""
        unary = x.features @ self.weights
        good, pairs = np.zeros(len(unary)), np.zeros((2, 2))
        n = np.diff(x.first)
        step = np.exp(self.follow)
        for size in np.unique(np.ceil(np.log2(n)).astype(int)):
            docs = np.flatnonzero(np.ceil(np.log2(n)).astype(int) == size)
            for some in np.array_split(docs, max(1, (len(docs) << int(size)) >> 20)):
                longest = n[some].max()
                at = x.first[some][:, None] + np.arange(longest)
                inside = np.arange(longest) < n[some][:, None]
                at = np.where(inside, at, 0)
                u = np.where(inside, unary[at], 0)
                local = np.stack([1 / (1 + np.exp(np.clip(u, -30, 30))), 1 / (1 + np.exp(-np.clip(u, -30, 30)))], 2)
                ahead, back = local.copy(), np.ones_like(local)
                for t in range(longest):
                    if t:
                        ahead[:, t] *= ahead[:, t - 1] @ step
                    ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
                for t in range(longest - 2, -1, -1):
                    now = (back[:, t + 1] * local[:, t + 1]) @ step.T
                    back[:, t] = np.where(inside[:, t + 1, None], now / now.sum(1, keepdims=True), 1)
                both = ahead * back
                both /= both.sum(2, keepdims=True)
                good[at[inside]] = both[:, :, 1][inside]
                joint = ahead[:, :-1, :, None] * step * (back * local)[:, 1:, None, :]
                joint /= joint.sum((2, 3), keepdims=True)
                pairs += (joint * inside[:, 1:, None, None]).sum((0, 1))
        return good, pairs

    def raw(self, x: Lines) -> np.ndarray:
        """Share of each text, by length, that is good."""
        good, _ = self.marginals(x)
        return np.add.reduceat(good * x.weight, x.first[:-1]) / np.add.reduceat(x.weight, x.first[:-1])

    def scores(self, x: Lines) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.raw(x) - self.middle), -30, 30)))


def fit(x: Lines, label: np.ndarray, steps: int = 120, rounds: int = 2) -> Field:
    """Fit the field to texts with labels 1 (good) and 0."""
    field = Field(np.zeros(x.features.shape[1]), np.zeros((2, 2)))
    text = np.repeat(np.arange(len(label)), np.diff(x.first))
    state = label[text].astype(int)
    last = np.zeros(len(text), bool)
    last[x.first[1:] - 1] = True
    # Both labels weigh the same, however rare one is.
    for turn in range(rounds):
        moments = [np.zeros(x.features.shape[1] + 4), np.zeros(x.features.shape[1] + 4)]
        observed = np.zeros((2, 2))
        np.add.at(observed, (state[:-1][~last[:-1]], state[1:][~last[:-1]]), 1)
        for i in range(1, steps + 1):
            good, pairs = field.marginals(x)
            slope = np.concatenate([x.features.T @ (state - good), (observed - pairs).ravel()]) / len(text)
            slope -= 1e-4 * np.concatenate([field.weights, field.follow.ravel()])
            moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
            move = 0.1 * (moments[0] / (1 - 0.9**i)) / (np.sqrt(moments[1] / (1 - 0.99**i)) + 1e-9)
            field.weights = field.weights + move[:-4]
            field.follow = field.follow + move[-4:].reshape(2, 2)
        if turn < rounds - 1:
            good, _ = field.marginals(x)
            worst = np.minimum.reduceat(good, x.first[:-1])[text]
            state = np.where(label[text] == 1, 1, (good > 0.5) & (good > worst)).astype(int)
    share = field.raw(x)
    # The document's score is a logistic curve of the good share, by Newton's method.
    columns, beta = np.column_stack([share, np.ones(len(share))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(columns @ beta, -30, 30)))
        bend = columns.T * (p * (1 - p)) @ columns + np.eye(2) * 0.02
        beta = beta + np.linalg.solve(bend, columns.T @ (label - p) - 0.02 * beta)
    field.slope, field.middle = float(beta[0]), float(-beta[1] / beta[0]) if beta[0] else 0.5
    return field


def _featured(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            x = lines(part["text"])
            yield pa.RecordBatch.from_arrays(
                [part["label"].cast(pa.int32()),
                 pa.array([x.features[a:b].astype("<f4").tobytes() for a, b in zip(x.first[:-1], x.first[1:], strict=True)]),
                 pa.array([x.weight[a:b].tobytes() for a, b in zip(x.first[:-1], x.first[1:], strict=True)])],
                ["label", "features", "weight"])


def train(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> Field:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and label (1 good, 0 bad); others and nulls are ignored.
    """
    chosen = (labels.where("label in (0, 1) and doc_id is not null").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
              .mapInArrow(_featured, "label int, features binary, weight binary").toArrow())
    if not len(sample):
        return Field(np.zeros(FEATURES), np.zeros((2, 2)))
    weight = [np.frombuffer(w, np.float64) for w in sample["weight"].to_pylist()]
    features = np.concatenate([np.frombuffer(f, "<f4") for f in sample["features"].to_pylist()]).reshape(-1, FEATURES)
    first = np.concatenate([[0], np.cumsum([len(w) for w in weight])])
    return fit(Lines(features.astype(float), np.concatenate(weight), first), sample["label"].to_numpy())


def score(docs: DataFrame, field: Field) -> DataFrame:
    """(doc_id, score, predicted) for each row of (doc_id, text); null counts as an empty text."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                s = field.scores(lines(part["text"]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(s), pa.array((s >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def good_only(docs: DataFrame, field: Field) -> DataFrame:
    """The rows whose text scores at least 0.5, with all their columns."""
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column(at)], ["text"])
            keep = [field.scores(lines(part["text"])) >= 0.5 for part in slices(texts, "text")]
            if keep:
                yield batch.filter(pa.array(np.concatenate(keep)))

    return docs.mapInArrow(run, docs.schema)
