"""Token ids in word-aligned binary blocks that decode without a loop over ids.

Each 64-bit word starts with a 4-bit selector that says how many ids of which
width the other 60 bits hold; the encoder takes as many ids as fit. An id too
wide for 60 bits follows its selector as a whole word. A block holds the words
of whole documents and the number of ids that its file has before it, so any
block can be decoded by itself. Spark writes the blocks as rows of Parquet
files, which makes a half-written file invisible and works in any store.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.subwords import subwords
from quayside.llm.words import slices

#: (ids in a word, bits of each) by selector; selector 0 says that the next word is one id.
SELECTORS = [(1, 64), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6),
             (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
#: A block is closed once it has this many ids.
BLOCK_IDS = 1 << 18


def encode(ids: np.ndarray) -> np.ndarray:
    """The 64-bit words for unsigned ids."""
    n = len(ids)
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(120, np.uint64)])
    widths = sorted({bits for _, bits in SELECTORS[1:]})
    widest = sum(((padded >= np.uint64(1 << bits)).view(np.uint8) for bits in widths), np.uint8(0))
    choice, have = np.zeros(n, np.uint8), 1
    for selector in range(15, 0, -1):  # ever more ids in a word, at most twice as many as before
        count, bits = SELECTORS[selector]
        # The widest of ``count`` ids from each place on is that of two shorter stretches.
        more = widest[count - have:]
        widest, have = np.maximum(widest[:len(more)], more), count
        choice[widest[:n] <= widths.index(bits)] = selector
    taken = np.array([c for c, _ in SELECTORS], np.uint8)[choice].tobytes()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += taken[at]
    starts = np.array(starts, np.int64)
    selectors = choice[starts]
    place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(selectors == 0)[:-1]]) if n else starts
    words = np.zeros(len(starts) + int((selectors == 0).sum()), np.uint64)
    for selector in np.unique(selectors):
        count, bits = SELECTORS[selector]
        own = selectors == selector
        if selector == 0:
            words[place[own] + 1] = padded[starts[own]]
            continue
        found = np.full(own.sum(), np.uint64(selector) << np.uint64(60))
        for j in range(count if bits else 0):
            found |= padded[starts[own] + j] << np.uint64(j * bits)
        words[place[own]] = found
    return words


def decode(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``encode`` made the words from."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selectors == 0):
        if not raw[at]:
            raw[at + 1] = True
    counts = np.where(raw, 0, np.array([c for c, _ in SELECTORS])[selectors])
    start = np.cumsum(counts) - counts
    ids = np.zeros(n + 120, np.uint64)
    for selector in np.unique(selectors[~raw]):
        count, bits = SELECTORS[selector]
        own = np.flatnonzero((selectors == selector) & ~raw)
        if selector == 0:
            ids[start[own]] = words[own + 1]
            continue
        for j in range(count if bits else 0):
            ids[start[own] + j] = words[own] >> np.uint64(j * bits) & np.uint64((1 << bits) - 1)
    return ids[:n]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Write the ids of (doc_id, text) to ``path``, documents in ascending order of doc_id.

    ``end_id`` ends each document. A null text counts as empty; a null doc_id
    comes first; rows with the same doc_id follow one another.
    """
    def blocks(batches):
        encoder, file = subwords(tokenizer), TaskContext.get().partitionId()
        written = block = held = 0
        names: list = []
        ids: list[np.ndarray] = []

        def close():
            data = encode(np.concatenate(ids))
            row = {"file": file, "block": block, "before": written, "doc_id": names,
                   "n_tokens": [len(x) for x in ids], "words": data.astype("<u8").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in (part for b in batches for part in slices(b, "text")):
            for doc_id, own in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"]), strict=True):
                names.append(doc_id)
                ids.append(np.append(own, np.uint32(end_id)))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield close()
                    written, block, held, names, ids = written + held, block + 1, 0, [], []
        if names:
            yield close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = docs.select("doc_id").limit(0).toArrow().schema.field(0).type
    schema = pa.schema([("file", pa.int32()), ("block", pa.int32()), ("before", pa.int64()),
                        ("doc_id", pa.list_(id_type)), ("n_tokens", pa.list_(pa.int64())), ("words", pa.binary())])
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, f"file int, block int, before long, doc_id array<{kind}>, n_tokens array<long>, words binary")
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Read documents back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is over the ids as little-endian unsigned 32-bit integers;
    ``with_ids`` adds them in that form.
    """
    files = spark.read.parquet(path)
    # One row for each file, so the running total is over a short table.
    totals = files.groupBy("file").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x))
                                       .alias("total"))
    order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("file_start"))
    kind = files.schema["doc_id"].dataType.elementType.simpleString()

    def documents(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                n = row["n_tokens"].flatten().to_numpy(zero_copy_only=False)
                words = np.frombuffer(row["words"][0].as_buffer(), "<u8")
                data = decode(words, int(n.sum())).astype("<u4")
                ends = np.cumsum(n)
                parts = [data[e - k:e].tobytes() for e, k in zip(ends, n, strict=True)]
                first = row["file_start"][0].as_py() + row["before"][0].as_py()
                arrays = [row["doc_id"].flatten(), pa.array(first + ends - n), pa.array(n),
                          pa.array([zlib.crc32(p) for p in parts], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    arrays, names = [*arrays, pa.array(parts, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(arrays, names)

    schema = f"doc_id {kind}, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    return (files.join(starts, "file").select("doc_id", "n_tokens", "words", "before", "file_start")
            .mapInArrow(documents, schema))
