"""A small causal self-attention model over subword ids, trained and run in numpy.

From the ids before it, each id attends to up to 31, weighs a handful of word
distributions by what it finds, and so predicts the next id. What an id tells is
how much likelier each distribution makes it, so the distributions serve as
the ids' vectors, too. They are learned by expectation and maximisation, and
the few dense weights between them by gradient steps. Both are sums over texts:
tasks can learn from a part of the texts each and add up what they found.
Texts are cut into steps of 16 ids; a window holds a step and the one before
it, so that windows overlap, and each id is scored once, with 16 ids before it
at least (but at a text's start).
"""

from __future__ import annotations

import copy
import math

import numpy as np

STEP = 16
WINDOW = 2 * STEP - 1
#: Word distributions, and size of the vectors that attention compares.
PARTS, COMPARED = 16, 4
#: Shapes of the dense weights.
SHAPES = {"query": (PARTS, COMPARED), "key": (PARTS, COMPARED), "value": (PARTS, PARTS),
          "own": (PARTS, PARTS), "distance": (WINDOW,)}
#: Keys that a query may see: none after itself.
_SEEN = np.arange(WINDOW)[None, :] <= np.arange(STEP)[:, None] + STEP - 1
_DISTANCE = np.maximum(np.arange(STEP)[:, None] + STEP - 1 - np.arange(WINDOW), 0)


class Attention:
    def __init__(self, counts: np.ndarray, seed: int = 0):
        """A model that knows only how often each id occurs."""
        rng = np.random.default_rng(seed)
        self.weights = {k: np.zeros(s, np.float32) for k, s in SHAPES.items()}
        for k in ("query", "key"):
            self.weights[k] += rng.normal(0, 0.1, SHAPES[k])
        back = np.eye(PARTS, dtype=np.float32)
        back[:, -1] = -1
        back[-1] = 0
        self.weights["value"] += 4 * back
        self.weights["own"] += back / 2
        self._steepness = {k: np.full(s, 1e-6, np.float32) for k, s in SHAPES.items()}
        self._counts = (counts + 0.01)[:, None]
        self._share(np.exp(rng.normal(0, 0.5, (len(counts), PARTS))))

    def _share(self, shares: np.ndarray) -> None:
        parts = self._counts * shares / shares.sum(1, keepdims=True)
        #: By id, its chance in each of the distributions.
        self.chances = (parts / parts.sum(0)).astype(np.float32)
        told = np.log(self.chances)
        told -= told.mean(1, keepdims=True)
        told[:, -1] = 1
        #: By id, its vector: what it tells of all distributions but the last, which follows, and a one.
        #: The last vector, of zeros, stands for what comes before a text.
        self.vectors = np.zeros((len(parts) + 1, PARTS), np.float32)
        np.clip(told, -4, 4, out=self.vectors[:-1])

    def copy(self) -> Attention:
        """A model with weights of its own, which shares the distributions."""
        other = copy.copy(self)
        other.weights, other._steepness = ({k: x.copy() for k, x in d.items()} for d in (self.weights, self._steepness))
        return other

    @property
    def learned(self) -> np.ndarray:
        """All that gradient steps change, in one array. Means of such arrays make sense."""
        return np.concatenate([x.ravel() for k in SHAPES for x in (self.weights[k], self._steepness[k])]).astype(float)

    @learned.setter
    def learned(self, values: np.ndarray) -> None:
        for k, shape in SHAPES.items():
            size = math.prod(shape)
            self.weights[k], self._steepness[k] = values[:2 * size].astype(np.float32).reshape(2, *shape)
            values = values[2 * size:]

    def set_parts(self, parts: np.ndarray) -> None:
        """Share each id's count out to the distributions as expected."""
        self._share(parts + (parts.sum(1, keepdims=True) + 0.1) * 0.02)

    def _forward(self, ids: np.ndarray):
        """For each step of ``ids`` but the first: all that leads to the weights of the distributions."""
        w = self.weights
        vectors = self.vectors[ids]
        seen, asking = _windows(vectors), vectors[STEP - 1:-1].reshape(-1, STEP, PARTS)
        key = _windows(vectors @ w["key"])
        query = _times(asking, w["query"])
        score = query @ key.transpose(0, 2, 1)
        highest = max(score.max(), -score.min()) + np.abs(w["distance"]).max()
        score += np.where(_SEEN, w["distance"][_DISTANCE], -np.inf)
        if not highest < 60:
            # The greatest becomes 0, so that not all shares can vanish, however strong the weights are.
            score -= score.max(2, keepdims=True)
        np.exp(score, out=score)
        score /= _total(score)
        found = score @ seen
        mix = _times(found, w["value"])
        mix += _times(asking, w["own"])
        np.exp(np.clip(mix, -60, 60, out=mix), out=mix)
        mix /= _total(mix)
        return asking, seen, key, query, score, found, mix

    def log_chances(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural logarithm of the chance of each id of each text, one after another."""
        ids, place = lay_out(texts, len(self.chances))
        out = np.ones(len(ids), np.float32)
        for a, b in _batches(len(ids)):
            mix = self._forward(ids[a - STEP:b])[-1]
            target = self.chances[np.minimum(ids[a:b], len(self.chances) - 1)]
            out[a:b] = np.einsum("ab,ab->a", mix.reshape(-1, PARTS), target)
        return np.log(np.maximum(out[place], 1e-30))

    def learn(self, texts: list[np.ndarray], parts: np.ndarray, rate: float = 0.3) -> None:
        """Gradient steps over texts; adds to ``parts`` how often each id is expected from each distribution."""
        ids, _ = lay_out(texts, len(self.chances))
        w = self.weights
        for a, b in _batches(len(ids)):
            asking, seen, key, query, score, found, mix = self._forward(ids[a - STEP:b])
            real = ids[a:b] < len(self.chances)
            target = np.where(real, ids[a:b], 0)
            share = mix.reshape(-1, PARTS) * self.chances[target]
            share *= (real / np.maximum(share.sum(1), 1e-30)).astype(np.float32)[:, None]
            _add(parts, target, share)
            share = share.reshape(mix.shape) - mix * real.reshape(-1, STEP, 1)
            to_score = _times(share, w["value"].T) @ seen.transpose(0, 2, 1)
            to_score -= np.einsum("abc,abc->ab", score, to_score)[..., None]
            to_score *= score
            slopes = {"query": _product(asking, to_score @ key), "key": _product(seen, to_score.transpose(0, 2, 1) @ query),
                      "value": _product(found, share), "own": _product(asking, share),
                      "distance": np.bincount(_DISTANCE.ravel(), (to_score.sum(0) * _SEEN).ravel(), WINDOW)}
            for k, slope in slopes.items():
                slope = slope / max(int(real.sum()), 1)
                self._steepness[k] += slope**2
                w[k] += (rate * slope / np.sqrt(self._steepness[k])).astype(np.float32)


def _batches(size: int):
    """Bounds of parts of 64 steps each, after the first step."""
    return ((a, min(a + 64 * STEP, size)) for a in range(STEP, size, 64 * STEP))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of products step by step: products so small that BLAS starts no threads for them."""
    return (a.transpose(0, 2, 1) @ b).sum(0)


def _times(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rows of all steps times the same weights, in one product."""
    return (rows.reshape(-1, rows.shape[2]) @ weights).reshape(*rows.shape[:2], -1)


def _total(rows: np.ndarray) -> np.ndarray:
    """The sum of each short row, which is faster as a product."""
    return rows @ np.ones((rows.shape[2], 1), rows.dtype)


def _windows(rows: np.ndarray) -> np.ndarray:
    """For each step but the first, the rows from the start of the one before it on, without copying them."""
    a, b = rows.strides
    return np.lib.stride_tricks.as_strided(rows, (len(rows) // STEP - 1, WINDOW, rows.shape[1]), (STEP * a, a, b), writeable=False)


def _add(table: np.ndarray, of: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the row of the table that ``of`` names."""
    of = of.astype(np.uint16 if len(table) <= 1 << 16 else np.int32)
    order = np.argsort(of, kind="stable")
    of = of[order]
    if len(of):
        start = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
        table[of[start]] += np.add.reduceat(rows[order], start)


def lay_out(texts: list[np.ndarray], filler: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts in whole steps, each after a step of fillers: all ids, and the place of each text's."""
    n = np.array([len(t) for t in texts], np.int64)
    size = (1 + -(-n // STEP)) * STEP
    first = np.concatenate([[0], np.cumsum(size)])
    place = np.repeat(first[:-1] + STEP - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
    ids = np.full(first[-1], filler, np.int32)
    if len(place):
        ids[place] = np.concatenate(texts)
    return ids, place
