"""Pack documents into as few training sequences of a fixed length as possible.

Only the number of pieces of each length matters for the packing, and there are
no more lengths than tokens in a sequence. That small table is packed in two
steps: first, sets of at most three pieces that provably do at least as well as
any other set holding their largest piece are fixed for good (dominance); then
the rest goes, longest first, where it leaves the least room (best fit). Spark
gives every piece its rank within its length, and with it its place.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.subwords import subwords
from quayside.llm.tables import stored
from quayside.llm.words import slices

#: Pieces of one length that are ranked in one task; more are spread over several.
RANKED_TOGETHER = 100_000


@dataclass
class Run:
    """Pieces of one length, from a rank on, and where they go: ``copies`` to each sequence."""

    length: int
    rank: int
    count: int
    sequence: int
    copies: int
    offset: int


def _dominating(left: np.ndarray, largest: int, capacity: int) -> tuple[int, ...] | None:
    """Up to three lengths, the largest among them, that no other set with it can beat."""
    def fitting(room: int, used: tuple[int, ...]) -> int:
        """The longest piece left that fits into the room; 0 if none."""
        sizes = np.flatnonzero(left[:room + 1])[::-1]
        return next((int(s) for s in sizes[:len(used) + 1] if left[s] > used.count(s)), 0)

    room = capacity - largest
    small = [int(s) for s in np.flatnonzero(left)[:4] for _ in range(min(4, int(left[s])))]
    small.remove(largest) if largest in small else None
    best = fitting(room, (largest,))
    if not best:
        return (largest,)
    if best == room or sum(small[:2]) > room or len(small) < 2:
        return (largest, best)
    if len(small) > 2 and sum(small[:3]) <= room:
        return None
    # At most two pieces fit beside the largest. The shorter of any two that fit is at most half the room.
    second = fitting(room - best, (largest, best))
    half = fitting(room // 2, (largest,))
    return (largest, best, second) if second and second >= half else None


def plan(counts: np.ndarray, capacity: int) -> list[Run]:
    """Pack ``counts[n]`` pieces of each length n from 1 to ``capacity``."""
    left = counts.astype(np.int64).copy()
    full: list[tuple[int, list[tuple[int, int]]]] = []
    for largest in range(capacity, 0, -1):
        while left[largest] and (chosen := _dominating(left, largest, capacity)):
            copies = {n: chosen.count(n) for n in chosen}
            times = min(int(left[n]) // k for n, k in copies.items())
            for n, k in copies.items():
                left[n] -= k * times
            full.append((times, list(copies.items())))
    # Sequences by the room left in them: how many, and (length, copies) in each.
    open_: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    for length in range(capacity, 0, -1):
        while left[length]:
            room = min((r for r in open_ if r >= length), default=capacity)
            times, held = open_[room].pop() if room in open_ else (int(left[length]), [])
            if room in open_ and not open_[room]:
                del open_[room]
            copies = min(room // length, int(left[length]))
            used = min(times, int(left[length]) // copies)
            if held and used < times:
                open_.setdefault(room, []).append((times - used, held))
            open_.setdefault(room - copies * length, []).append((used, [*held, (length, copies)]))
            left[length] -= used * copies
    runs, ranks, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for times, held in [*full, *(x for same in open_.values() for x in same)]:
        offset = 0
        for length, copies in held:
            runs.append(Run(length, int(ranks[length]), times * copies, sequence, copies, offset))
            ranks[length] += times * copies
            offset += length * copies
        sequence += times
    return runs


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Token pieces of each document (doc_id, text): its ids, then ``end_id``.

    A document longer than a sequence is cut into full pieces, of which the
    first may be shorter. A null text counts as empty.
    """
    def cut(batches):
        encoder = subwords(tokenizer)
        for batch in (part for b in batches for part in slices(b, "text")):
            index, rows = [], []
            for i, own in enumerate(encoder.encode_all(batch["text"])):
                ids = np.append(own.astype("<u4"), np.uint32(end_id))
                start = 0
                for piece, stop in enumerate(range(len(ids) % capacity or capacity, len(ids) + 1, capacity)):
                    data = ids[start:stop].tobytes()
                    index.append(i)
                    rows.append((piece, start, stop - start, zlib.crc32(data), *[data] * with_ids))
                    start = stop
            columns = list(zip(*rows, strict=True)) or [[]] * (4 + with_ids)
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=False)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(arrays) + 1]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(index, pa.int64())), *arrays], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
         with_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its sequence_id and its offset there.

    Repeated rows are packed once each; an empty table gives no rows. Columns
    other than doc_id and text are ignored.
    """
    found = stored(pieces(docs, tokenizer, capacity, end_id, with_ids), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in found.groupBy("length").count().toLocalIterator():  # at most one row for each length
        counts[row["length"]] = row["count"]
    runs = plan(counts, capacity)
    spread = int(counts.max()) // RANKED_TOGETHER + 1
    salted = found.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(spread)).cast("int"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (salted.groupBy("length", "salt").count()
             .select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    ranked = (salted.withColumn("rank", F.row_number().over(within) - 1)
              .join(sizes, ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("before")))
    table = np.array([(r.length, r.rank, r.sequence, r.copies, r.offset) for r in runs] or [(0,) * 5], np.int64)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    names = found.columns

    def place(batches):
        keys = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            _, first, sequence, copies, offset = table[np.searchsorted(keys, length << 44 | rank, "right") - 1].T
            sequence, offset = sequence + (rank - first) // copies, offset + (rank - first) % copies * length
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(sequence), pa.array(offset)],
                                             [*names, "sequence_id", "offset"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    return ranked.select(*names, "rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves (sequence_id, ids) of a packing made with ``with_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_, x: F.concat(all_, x["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
