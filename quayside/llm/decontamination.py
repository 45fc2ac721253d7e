"""Find documents that hold passages of a benchmark, also with words changed.

Texts are seen as passages weighted by term frequency and rarity, over the words
that the benchmark uses. A randomised singular value decomposition over all
passages of the corpus and the benchmark gives a small latent space; it is built
from one sum over the corpus, which every task adds its part to. Windows of the
documents that may hold enough of a benchmark passage by their places there are
candidates. They count as leaks when most of the passage's words stand in them in
the same order, the words at its end, where answers are, among them. Which words
were replaced doesn't matter; if the rare ones were, the others must stand close.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import summed
from quayside.llm.words import Words, slices, words

#: Words in a step of the search window, steps in a window, and the longest benchmark passage, which a window always holds.
STEP, STEPS, PASSAGE = 32, 3, 64
#: Benchmark passages searched for together, and dimensions of the latent space beyond one for each of them.
TOGETHER, EXTRA = 200, 48
#: Shorter benchmark texts are too common to tell a leak.
SHORTEST = 8
#: A leak has at least this share of the benchmark passage's words among the rarest ones that it is searched by.
TELLING = 0.25
#: How much more than the whole corpus the benchmark's passages shape the latent space, which so holds them nearly whole.
OWN = 1e4
#: With this share of the weight of its rarest words, a passage may have any words between its own. Otherwise they must
#: stand in a stretch of at most so many times its length, since frequent words alone are found in order by chance.
COVERED, STRETCH = 0.6, 1.5
#: What the latent space may take from a product, as a share of it.
LOST = 0.02


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence, all of ``a`` at once in the bits of an integer."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = rest = (1 << len(a)) - 1
    for x in b:
        if here := rest & places.get(x, 0):
            rest = (rest + here | rest - here) & full
    return len(a) - rest.bit_count()


def _together(wanted: list, here: list, alike: float) -> bool:
    """Whether a stretch not much longer than ``wanted`` has that share of its words in order."""
    size = int(STRETCH * len(wanted))
    return any(common_words(wanted, here[i:i + size]) >= alike * len(wanted) - 1e-9 for i in range(max(len(here) - size, 0) + 1))


class _Terms:
    """Finds the words of a vocabulary, given by sorted hashes, in texts."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[vocabulary >> np.uint64(48)] = True

    def find(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Places of vocabulary words among all words, and which words they are."""
        at = np.flatnonzero(self.maybe[w.hashes >> np.uint64(48)])
        found = np.minimum(np.searchsorted(self.vocabulary, w.hashes[at]), len(self.vocabulary) - 1)
        own = self.vocabulary[found] == w.hashes[at]
        return at[own], found[own]


def _units(w: Words, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text into units of ``size`` words: the unit of each place, and where each text's units begin."""
    first = np.concatenate([[0], np.cumsum(-(-w.counts() // size))])
    text = np.searchsorted(w.first, at, "right") - 1
    return first[text] + (at - w.first[text]) // size, first


def _sums(table: np.ndarray, rows: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """Sum, for each group, the rows of the table that it names; groups must be in order."""
    out = np.zeros((n, table.shape[1]), np.float32)
    for at in range(0, len(group), 1024):  # so many rows fit the processor's cache
        own = group[at:at + 1024]
        start = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        out[own[start]] += np.add.reduceat(table[rows[at:at + 1024]], start)
    return out


def _spread(terms: _Terms, weighted: np.ndarray, w: Words) -> np.ndarray:
    """The product of the passages' transposed word counts, the counts themselves and ``weighted``."""
    at, term = terms.find(w)
    own = weighted[:, 0] != 0
    at, term = at[own[term]], term[own[term]]
    unit, first = _units(w, at, PASSAGE)
    passages = _sums(weighted, term, unit, first[-1])
    order = np.argsort(term, kind="stable")
    return _sums(passages, unit[order], term[order], len(weighted))


def _telling(items: Words, vocabulary: np.ndarray, weight: np.ndarray, alike: float) -> tuple[np.ndarray, np.ndarray]:
    """For each item how often it has each word, its rarest words only, and the least product of a leak with it.

    A leak may lack any of an item's words, but no more than ``alike`` allows. Of
    so many words and a few more, it has these few at least, if only the most
    frequent ones. So the other words aren't needed to find it.
    """
    own, least = np.zeros((len(items.first) - 1, len(vocabulary)), np.float32), []
    for row, a, b in zip(own, items.first[:-1], items.first[1:], strict=True):
        term = np.searchsorted(vocabulary, items.hashes[a:b])
        few = max(1, int(TELLING * (b - a)))
        term = term[np.argsort(-weight[term], kind="stable")][:int((1 - alike) * (b - a) + 1e-9) + few]
        np.add.at(row, term, 1)
        least.append((weight[term[-few:]]**2).sum())
    return own, np.array(least)


def _latent(docs: DataFrame, items: Words, dimensions: int, alike: float) -> tuple[_Terms, np.ndarray, np.ndarray, np.ndarray]:
    """The vocabulary of the items, for each word its weight times its place in the latent space, the items' places there,
    and the least product of a leak with each item."""
    vocabulary = np.unique(items.hashes)
    terms = _Terms(vocabulary)

    def frequencies(batches):
        counts, passages = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                w = words(part["text"])
                at, term = terms.find(w)
                unit, first = _units(w, at, PASSAGE)
                once = np.unique(unit * len(vocabulary) + term) % len(vocabulary)
                counts += np.bincount(once, minlength=len(vocabulary))
                passages += int(first[-1])
        return [counts, np.array([passages])]

    counts, passages = summed(docs.select("text"), frequencies)
    total = max(int(passages[0]), 1)
    # Words that stand everywhere weigh little, but never nothing: a widespread leak makes all its words frequent.
    weight = np.log1p(total / (counts + 0.5)).astype(np.float32)
    own, least = _telling(items, vocabulary, weight, alike)
    weight[~own.any(0)] = 0
    mixed = np.random.default_rng(0).standard_normal((len(vocabulary), dimensions)).astype(np.float32)
    weighted = mixed * weight[:, None]

    def part_of_product(batches):
        out = np.zeros((len(vocabulary), dimensions), np.float32)
        for batch in batches:
            for part in slices(batch, "text"):
                out += _spread(terms, weighted, words(part["text"]))
        return [out.ravel()]

    product = summed(docs.select("text"), part_of_product)[0].reshape(-1, dimensions).astype(float)
    product += OWN * total * own.T.astype(float) @ (own @ weighted)
    product *= weight[:, None]
    # A low-rank form of the passages' products with one another, from their product with the random matrix.
    small = mixed.T.astype(float) @ product
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    good = values > values.max() * 1e-9
    axes, size, _ = np.linalg.svd(product @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    places = (axes[:, size > size.max() * 1e-7] * weight[:, None]).astype(np.float32)
    return terms, places, own @ places, least


def _passages(benchmark: DataFrame) -> list[tuple[object, list[int], str]]:
    """Benchmark texts, cut where longer than a window holds, as (item_id, word hashes, words)."""
    out = []
    for batch in benchmark.select("item_id", "text").where("text is not null").distinct().toArrow().to_batches():
        w = words(batch["text"])
        for i, item in enumerate(batch["item_id"].to_pylist()):
            a, b = w.first[i], w.first[i + 1]
            cuts = np.linspace(a, b, -(-(b - a) // PASSAGE) + 1).astype(int) if b > a else [a]
            out += [(item, w.hashes[x:y].tolist(), " ".join(w.text(j) for j in range(x, y)))
                    for x, y in zip(cuts[:-1], cuts[1:], strict=True) if y - x >= SHORTEST]
    return sorted(out, key=lambda x: (str(x[0]), x[2]))


def _search(docs: DataFrame, items: list, alike: float, item_type: str) -> DataFrame:
    own = words(pa.array([text for _, _, text in items]))
    terms, places, queries, least = _latent(docs, own, len(items) + EXTRA, alike)
    least = (1 - LOST) * least
    norms = np.maximum(np.linalg.norm(queries, axis=1), 1e-6)
    weighty = places.any(1)

    def leaks(w: Words) -> dict:
        at, term = terms.find(w)
        heavy = weighty[term]
        unit, first = _units(w, at[heavy], STEP)
        steps = np.zeros((first[-1] + STEPS - 1, places.shape[1]), np.float32)
        steps[:first[-1]] = _sums(places, term[heavy], unit, first[-1])
        # A window may run on into the next text of the batch; its words are cut at the text's end below.
        window = reduce(np.add, (steps[j:j + first[-1]] for j in range(STEPS)))
        length = np.linalg.norm(window, axis=1)
        full = np.flatnonzero(length >= (least / norms).min())
        product = window[full] @ queries.T
        near, covered = product >= least, product >= COVERED * norms**2
        found: dict = {}
        for i, j in zip(*np.nonzero(near), strict=True):
            text = int(np.searchsorted(first, full[i], "right")) - 1
            start = int(w.first[text] + (full[i] - first[text]) * STEP)
            here = w.hashes[start:min(start + STEP * STEPS, w.first[text + 1])].tolist()
            item, wanted, _ = items[j]
            share = common_words(wanted, here) / len(wanted)
            end = wanted[-max(4, len(wanted) // 4):]
            if (share >= alike and 2 * common_words(end, here) >= len(end)
                    and (covered[i, j] or _together(wanted, here, alike))):
                found[text, item] = max(found.get((text, item), (0.0, 0)), (share, -int(start - w.first[text])))
        return found

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                found = leaks(words(part["text"]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array([t for t, _ in found], pa.int64())),
                     pa.array([i for _, i in found], kind), pa.array([s for s, _ in found.values()], pa.float64()),
                     pa.array([-p for _, p in found.values()], pa.int64())],
                    ["doc_id", "item_id", "share", "word"])

    kind = pa.array([i for i, _, _ in items]).type
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {doc_type}, item_id {item_type}, share double, word long")


def leaks(docs: DataFrame, benchmark: DataFrame, alike: float = 0.7) -> DataFrame:
    """(doc_id, item_id, share, word): which documents hold which benchmark texts.

    ``share`` is the part of the benchmark text's words (of its best part, if
    long) that the document has in the same order; ``word`` is where its window
    starts. ``benchmark`` (item_id, text) is searched for in blocks, each of
    which reads the corpus anew. Null and empty texts, and benchmark texts of
    fewer than eight words, match nothing. Repeated documents get rows each.
    """
    docs = docs.select("doc_id", "text")
    items = _passages(benchmark)
    kind = benchmark.schema["item_id"].dataType.simpleString()
    blocks = [_search(docs, items[i:i + TOGETHER], alike, kind) for i in range(0, len(items), TOGETHER)]
    if not blocks:
        return docs.select("doc_id", F.lit(None).cast(kind).alias("item_id"), F.lit(0.0).alias("share"),
                           F.lit(0).cast("long").alias("word")).limit(0)
    return reduce(DataFrame.union, blocks)
