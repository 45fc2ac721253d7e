"""Groups of documents whose sets of word shingles overlap by a given share.

Each document gets a sketch of registers: for every register the least of the
hashes of its shingles, as an exponential variable on an exponential scale.
Sketches of parts merge by their greatest registers, and equal registers are
the likelier the more two documents share. Documents that agree on a band of
registers are candidates; from both sketches and set sizes the most likely
overlap is estimated, pairs for which the wanted overlap is out of question
go, and the others are confirmed on their full sets.

Groups of copies don't make pairs of all their members. Equal sets count as one
from the start. How many of a candidate's shingles any other candidate has is
the most that two can share, which rules out most pairs before they are made. In
a bucket of candidates all members are then compared with a few leaders. Those
still apart are compared with all they may be linked to, block by block, and a
block gives one link for each two groups that it joins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import components
from quayside.llm.tables import stored
from quayside.llm.words import mix, shingles, slices, words

#: Registers, and how many make a band. At an overlap of 0.8 all 30 bands miss with a chance of 7e-6.
REGISTERS, BAND = 150, 5
#: Base of the register scale, and the rate of the exponential variables.
SCALE, RATE = 1.02, 20.0
#: How often bucket members are compared with one leader before those still apart are compared with each other.
LEADERS = 3
#: A pair goes unconfirmed only if its sketch is e**UNLIKELY times less likely at any wanted overlap than at the best one.
UNLIKELY = 16.0
#: Documents in a block.
BLOCK = 128
#: Bytes of text whose shingles are made at once. Their arrays take many times as much memory.
TEXT = 1 << 20
#: Shingles that are counted in one task, about.
COUNTED = 4_000_000


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, and where each text's begin."""
    found, first = shingles(words(texts), size)
    own = [np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return (np.concatenate(own) if own else found), np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(int)


def sketch(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Registers (one row per set) of sets of shingle hashes; empty sets have zeros."""
    full = np.flatnonzero(np.diff(first))
    out = np.zeros((len(first) - 1, REGISTERS), np.uint16)
    seeds = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    for i, seed in enumerate(seeds if len(full) else []):
        least = np.minimum.reduceat(found * seed, first[full]).astype(np.float64) / 2.0**64
        variable = np.maximum(-np.log1p(-np.minimum(least, 1 - 1e-16)), 1e-30) / RATE
        out[full, i] = np.clip(np.floor(1 - np.log(variable) / np.log(SCALE)), 0, 65535)
    return out


def worth_confirming(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, overlap: float) -> np.ndarray:
    """Whether two sketches (rows of a and b) leave it possible that the sets overlap so much.

    Counts the registers that are greater in a, greater in b and equal, and
    takes the likelihood of these counts for all possible overlaps.
    """
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    grid = np.append(np.linspace(0, 1, 101), overlap)[None, :]
    possible = grid <= np.minimum(u / v, v / u) + 1e-9

    def chance(x):
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (SCALE - 1) / SCALE) / np.log(SCALE), 1e-9, 1 - 1e-9)

    up, down = chance(u - v * grid), chance(v - u * grid)
    same = np.clip(1 - up - down, 1e-9, 1)
    likely = more * np.log(up) + less * np.log(down) + (a.shape[1] - more - less) * np.log(same)
    likely = np.where(possible, likely, -np.inf)
    wanted = np.where(grid >= overlap, likely, -np.inf).max(1)
    return (wanted > -np.inf) & (wanted >= likely.max(1) - UNLIKELY)


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", TEXT):
                found, first = _sets(part["text"], size)
                registers = sketch(found, first)
                n = np.diff(first)
                totals = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (found, mix(found))]
                one, two = (t[first[1:]] - t[first[:-1]] for t in totals)
                bands = registers[:, :REGISTERS // BAND * BAND].reshape(len(n), -1, BAND).astype(np.uint64)
                keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
                for j in range(BAND):
                    keys = mix(keys + bands[:, :, j])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n, pa.int64()), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                     pa.array([r.tobytes() for r in registers], pa.binary()),
                     pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "sum_a", "sum_b", "registers", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_shingles long, sum_a long, sum_b long, registers binary, "
                                "bands array<long>")


def _likely(pairs: DataFrame, sketches: DataFrame, overlap: float) -> DataFrame:
    """Of distinct pairs (a, b), those that their sketches don't rule out."""
    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("registers_a", "registers_b"))
            n_a, n_b = (batch[c].to_numpy().astype(float) for c in ("n_a", "n_b"))
            yield batch.select(["a", "b"]).filter(pa.array(worth_confirming(a, b, n_a, n_b, overlap)))

    def side(x):
        return sketches.select(F.col("doc_id").alias(x), F.col("registers").alias(f"registers_{x}"),
                               F.col("n_shingles").alias(f"n_{x}"))

    kind = sketches.schema["doc_id"].dataType.simpleString()
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * (overlap - 1e-9))
            .mapInArrow(run, f"a {kind}, b {kind}"))


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    """The distinct shingles of each document, as the bytes of their sorted hashes."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", TEXT):
                found, first = _sets(part["text"], size)
                data = [found[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(data, pa.binary())], ["doc_id", "shingles"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shingles binary")


def _shared(sets: DataFrame) -> DataFrame:
    """(doc_id, shared): how many shingles of each set are in another one, too."""
    total = sets.agg(F.coalesce(F.sum(F.octet_length("shingles")), F.lit(0))).first()[0] // 8
    n = total // COUNTED + 1

    def deal(batches):
        for batch in batches:
            data = batch["shingles"].to_pylist()
            hashes = np.frombuffer(b"".join(data), np.uint64)
            text = np.repeat(np.arange(len(data), dtype=np.uint32), [len(x) // 8 for x in data])
            bucket = (hashes >> np.uint64(40)).astype(np.int64) * n >> 24
            order = np.argsort(bucket, kind="stable")
            own, start = np.unique(bucket[order], return_index=True)
            parts = [order[a:b] for a, b in zip(start, np.append(start[1:], len(order)), strict=True)]
            for b, at in zip(own, parts, strict=True):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b], pa.int64()), pa.array([batch["doc_id"].to_pylist()], pa.list_(batch["doc_id"].type)),
                     pa.array([hashes[at].tobytes()]), pa.array([text[at].tobytes()])], ["bucket", "ids", "hashes", "texts"])

    def count(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["hashes"]]
        order = np.concatenate(hashes)
        order.sort()
        twice = order[1:][order[1:] == order[:-1]]
        ids, shared = [], []
        for own, text, names in zip(hashes, table["texts"], table["ids"], strict=True):
            found = twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own if len(twice) else np.zeros(len(own), bool)
            shared.append(np.bincount(np.frombuffer(text.as_buffer(), np.uint32)[found], minlength=len(names.values)))
            ids.append(names.values)
        shared = np.concatenate(shared)
        out = pa.table({"doc_id": pa.chunked_array(ids), "shared": pa.array(shared, pa.int64())})
        return out.filter(pa.array(shared > 0))

    kind = sets.schema["doc_id"].dataType.simpleString()
    return (sets.mapInArrow(deal, f"bucket long, ids array<{kind}>, hashes binary, texts binary").groupBy("bucket")
            .applyInArrow(count, f"doc_id {kind}, shared long").groupBy("doc_id").agg(F.sum("shared").alias("shared")))


def _confirmed(pairs: DataFrame, sets: DataFrame, overlap: float) -> DataFrame:
    """Of pairs (a, b), those whose full shingle sets overlap by the wanted share."""
    percent = round(overlap * 100)

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch["shingles_a"], batch["shingles_b"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                x, y = (x, y) if len(x) <= len(y) else (y, x)
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = sets.schema["doc_id"].dataType.simpleString()
    return (pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
            .mapInArrow(compare, f"a {kind}, b {kind}"))


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` has in common with each of ``b``."""
    both = [np.concatenate(x) for x in (a, b)]
    owner = [np.repeat(np.arange(len(x)), [len(y) for y in x]) for x in (a, b)]
    known = np.intersect1d(*both)
    out = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, len(known), 4096):
        part, sides = known[at:at + 4096], []
        for hashes, own, n in zip(both, owner, out.shape, strict=True):
            place = np.minimum(np.searchsorted(part, hashes), len(part) - 1)
            here = part[place] == hashes
            sides.append(np.zeros((n, len(part)), np.float32))
            sides[-1][own[here], place[here]] = 1
        out += sides[0] @ sides[1].T
    return out


def _block_links(apart: DataFrame, sets: DataFrame, overlap: float) -> DataFrame:
    """Links (a, b) between groups that share buckets, one at least for any two groups that have some.

    Documents that buckets connect form a field. The largest group of a field is
    compared with the others, but not within itself.
    """
    percent = round(overlap * 100)
    heads = apart.groupBy("band").agg(F.min("doc_id").alias("b"))
    fields = components(apart.join(heads, "band").select(F.col("doc_id").alias("a"), "b"))
    members = stored(apart.select("doc_id", "group").distinct()
                     .join(fields.select(F.col("node").alias("doc_id"), F.col("component").alias("field")), "doc_id"), "fields")
    largest = (members.groupBy("field", "group").count().groupBy("field")
               .agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.sum("count").alias("size")))
    placed = (members.join(largest, "field").withColumn("inner", F.col("group") == F.col("largest"))
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / BLOCK)))
              .join(sets, "doc_id"))
    blocks = placed.groupBy("field", "inner", "block").agg(F.collect_list(F.struct("doc_id", "group", "shingles")).alias("own"))
    blocks = stored(blocks, "blocks")
    other = blocks.toDF("field", "inner_b", "block_b", "other")
    pairs = blocks.join(other, "field").where("not inner and (inner_b or block <= block_b)").select("own", "other")

    def compare(batches):
        for own, other in ((b["own"][i].values, b["other"][i].values) for b in batches for i in range(len(b))):
            hashes = [[np.frombuffer(x.as_buffer(), np.uint64) for x in side.field("shingles")] for side in (own, other)]
            size = [np.array([len(x) for x in side]) for side in hashes]
            both = _common(*hashes).astype(np.int64)
            a, b = np.nonzero(100 * both >= percent * (size[0][:, None] + size[1][None, :] - both))
            found: dict = {}
            groups, names = ([x.field(c).to_pylist() for x in (own, other)] for c in ("group", "doc_id"))
            for i, j in zip(a, b, strict=True):
                if groups[0][i] != groups[1][j]:
                    found.setdefault((groups[0][i], groups[1][j]), (names[0][i], names[1][j]))
            kind = own.field("doc_id").type
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found.values()], kind) for k in (0, 1)], ["a", "b"])

    kind = sets.schema["doc_id"].dataType.simpleString()
    return pairs.mapInArrow(compare, f"a {kind}, b {kind}")


def _apart(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """Bucket members with their present group, in buckets where more than one group meets."""
    groups = components(links).withColumnRenamed("node", "doc_id")
    named = buckets.join(groups, "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id")).drop("component")
    mixed = named.groupBy("band").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y")
    return named.join(mixed.select("band"), "band", "left_semi")


def _met(buckets: DataFrame) -> DataFrame:
    """Members of buckets that have more than one."""
    return buckets.join(buckets.groupBy("band").count().where("count > 1").select("band"), "band", "left_semi")


def near_duplicates(docs: DataFrame, size: int = 5, overlap: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents (doc_id, text) are linked when the distinct runs of ``size`` words
    that both have are at least ``overlap`` of those that either has. A group
    is all that links connect; its smallest doc_id names it and is kept. A text
    with fewer words has its whole sequence as its only shingle; null and
    wordless texts are linked with nothing. Rows must have distinct doc_ids; a
    row with a null doc_id forms a group of its own. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(_sketched(docs, size), "sketches")
    same = ["n_shingles", "sum_a", "sum_b"]
    first = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first"))
    distinct = stored(sketches.join(first, [*same], "inner").where("doc_id = first").drop("first"), "distinct_sets")
    buckets = _met(distinct.select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band")))
    candidates = stored(buckets.select("doc_id").distinct(), "candidates")
    sets = stored(_full_sets(docs.join(candidates, "doc_id", "left_semi"), size), "shingles")
    # Sets that overlap enough share at least this part of both their sizes together.
    part = overlap / (1 + overlap) - 1e-9
    possible = _shared(sets).join(distinct.select("doc_id", F.col("n_shingles").alias("n")), "doc_id")
    possible = stored(possible.where(F.col("shared") >= F.col("n") * (overlap - 1e-9)), "possible")
    buckets = stored(_met(buckets.drop("n").join(possible, "doc_id")), "buckets")
    kind = docs.schema["doc_id"].dataType.simpleString()
    links = docs.sparkSession.createDataFrame([], f"a {kind}, b {kind}")
    tested = links
    apart = buckets.withColumn("group", F.col("doc_id"))
    for turn in range(LEADERS):
        # The first leader has the most in common with others, as an original has with its edited copies.
        by = -F.col("shared") / F.col("n") if turn == 0 else F.xxhash64("doc_id", F.lit(turn))
        leader = F.min_by(F.struct("doc_id", "group", "n", "shared"), F.struct(by, "doc_id")).alias("x")
        enough = F.least("shared", "x.shared") >= (F.col("n") + F.col("x.n")) * part
        pairs = (apart.join(apart.groupBy("band").agg(leader), "band").where((F.col("group") != F.col("x.group")) & enough)
                 .select(F.least("doc_id", "x.doc_id").alias("a"), F.greatest("doc_id", "x.doc_id").alias("b")).distinct())
        pairs = stored(_likely(pairs.join(tested, ["a", "b"], "left_anti"), distinct, overlap), "pairs")
        links = stored(links.union(_confirmed(pairs, sets, overlap)), "links")
        tested = tested.union(pairs)
        apart = stored(_apart(buckets, links), "apart")
    links = stored(links.union(_block_links(apart, sets, overlap)), "links")
    groups = components(links).select(F.col("node").alias("first"), "component")
    return (sketches.join(first, same, "left").join(groups, "first", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "first", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))
