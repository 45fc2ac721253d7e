"""Score texts by a language model: word counts over the whole corpus, and attention over subwords.

The chance of a word is a weighted mean of two. For one, the attention model predicts
the word's first subword from the text so far, and the corpus counts tell how
often words that start so are this one. For the other, the attention model
spells the whole word. So known words keep their counts, but for the language
and style that the text so far shows, while new and rare ones are spelled. The
second weighs as much as new words are likely: the share of training tokens
that are words which occur once.

Texts are read and encoded once. Texts that lie together form a block, in which
each distinct word is encoded once and gets a number; what is stored of a text
are the numbers of its words and its subword ids. Word counts never pass
through one place: a block sends its distinct words, with their counts, to
buckets of words, where they are added up, and gets the totals of its own back.

The attention model learns from every training text once, in rounds. In each,
all tasks go on from the same model with texts of their own, and what they
learned is averaged, or added up, for the next round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.attention import PARTS, Attention
from quayside.llm.subwords import spread, subwords
from quayside.llm.tables import stored, summed
from quayside.llm.words import slices, words

#: Bytes of text in a block, at most, unless one text has more; and in all blocks for each bucket of words.
BLOCK, BUCKET = 8 << 20, 64 << 20
#: The training texts are dealt into rounds in these proportions.
ROUNDS = (1, 1, 1, 1, 2, 2, 4, 4)
#: Bytes of text from which one task learns in a round: at least, and at most unless there are too few processors.
LEARNED = 4 << 20, 256 << 20
#: What the rounds before count for when the distributions are made anew.
KEPT = 0.5


def _bucket(hashes: np.ndarray, n: int) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) * n >> 24


def _rows(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Parts of an array as bytes; part i starts at first[i]."""
    return pa.array([values[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """As ``_rows``, but each part has the lowest bytes of all numbers first, and so on: the highest, mostly zeros, take no space."""
    data = values.view(np.uint8).reshape(-1, values.itemsize)
    return pa.array([data[a:b].T.tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())


def _unpacked(part: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(part, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def coded(docs: DataFrame, tokenizer: str, buckets: int) -> DataFrame:
    """Encode (doc_id, text, training, round) in blocks.

    Gives two kinds of rows. Those with a ``bucket`` hold distinct words of a
    block, by hash and in order, and how often its training texts have them.
    The others hold a text each: the numbers of its words in the block, its
    subword ids, and a bit for each id that tells whether it ends a word. A
    word that the tokenizer can't encode has one id, the vocabulary's size.
    """
    schema = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary()),
                        ("doc_id", pa.null()), ("training", pa.bool_()), ("round", pa.int32()), ("words", pa.binary()),
                        ("ids", pa.binary()), ("ends", pa.binary())])

    def run(batches):
        encoder, task = subwords(tokenizer), TaskContext.get().partitionId()
        none = np.array([encoder.vocabulary], np.min_scalar_type(encoder.vocabulary))
        for number, part in enumerate(s for b in batches for s in slices(b, "text", BLOCK)):
            block, w = task << 32 | number, words(part["text"])
            hashes, first, numbers = np.unique(w.hashes, return_index=True, return_inverse=True)
            data = w.data.tobytes().lower()
            spelled = encoder.encode_words([data[a:b].decode("utf-8", "replace")
                                            for a, b in zip(w.start[first].tolist(), w.end[first].tolist(), strict=True)])
            spelled = [x or none.astype(encoder.type).tobytes() for x in spelled]
            ids, end = spread(spelled, numbers, encoder.type)
            ids, last = ids.astype(none.dtype), np.zeros(end[-1], bool)
            last[end[1:] - 1] = True
            found = {"doc_id": part["doc_id"], "training": part["training"], "round": part["round"],
                     "words": _packed(numbers.astype(np.int32), w.first), "ids": _rows(ids, end[w.first]),
                     "ends": pa.array([np.packbits(last[a:b]).tobytes() for a, b in zip(end[w.first[:-1]], end[w.first[1:]], strict=True)],
                                      pa.binary())}
            yield _batch(schema, part.schema.field("doc_id").type, len(part), block, found)
            training = np.repeat(part["training"].to_numpy(zero_copy_only=False).astype(float), w.counts())
            counts = np.bincount(numbers, training, len(hashes)).astype(np.uint32)
            bucket, start = np.unique(_bucket(hashes, buckets), return_index=True)
            start = np.append(start, len(hashes))
            yield _batch(schema, part.schema.field("doc_id").type, len(bucket), block,
                         {"bucket": pa.array(bucket), "hashes": _rows(hashes, start), "counts": _packed(counts, start)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "training", "round").mapInArrow(
        run, f"block long, bucket long, hashes binary, counts binary, doc_id {kind}, training boolean, round int, "
             "words binary, ids binary, ends binary")


def _batch(schema: pa.Schema, key: pa.DataType, rows: int, block: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """Rows of a block; columns that are not given are null."""
    columns = {"block": pa.array(np.full(rows, block, np.int64))} | columns
    types = {f.name: key if f.name == "doc_id" else f.type for f in schema}
    return pa.RecordBatch.from_pydict({c: columns.get(c, pa.nulls(rows, t)) for c, t in types.items()},
                                      pa.schema(list(types.items())))


def word_totals(of_words: DataFrame) -> DataFrame:
    """For each block's distinct words, how often the training texts of all blocks have them."""
    def total(table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
        counts = np.concatenate([_unpacked(x, np.uint32) for x in table["counts"].to_pylist()])
        distinct, group = np.unique(hashes, return_inverse=True)
        sums = np.bincount(group, counts, len(distinct)).astype(np.int64)
        ends = np.cumsum([0, *(len(h) // 8 for h in table["hashes"].to_pylist())])
        first = np.arange(len(table)) == 0
        return pa.table({"block": table["block"], "bucket": table["bucket"], "counts": _packed(sums[group], ends),
                         "known": pa.array(first * int((sums > 0).sum())), "once": pa.array(first * int((sums == 1).sum())),
                         "tokens": pa.array(first * int(sums.sum()))})

    return (of_words.select("block", "bucket", "hashes", "counts").groupBy("bucket")
            .applyInArrow(total, "block long, bucket long, counts binary, known long, once long, tokens long"))


def _ids(part: pa.RecordBatch | pa.Table, vocabulary: int) -> list[np.ndarray]:
    return [np.frombuffer(x, np.min_scalar_type(vocabulary)) for x in part["ids"].to_pylist()]


def _last(part: pa.RecordBatch | pa.Table, ids: list[np.ndarray]) -> np.ndarray:
    """Where words end, in the ids of all texts together."""
    bits = [np.unpackbits(np.frombuffer(e, np.uint8), count=len(i)) for e, i in zip(part["ends"].to_pylist(), ids, strict=True)]
    return np.flatnonzero(np.concatenate(bits or [[]]))


def fit(texts: DataFrame, vocabulary: int, size: int) -> tuple[Attention, np.ndarray, np.ndarray]:
    """The attention model, and by id the share of words that start with it and the chance that it ends one.

    Takes coded training texts and about how many bytes of text they stand for.
    """
    def count(batches):
        total = [np.zeros(vocabulary + 1, np.int64) for _ in range(3)]
        for part in (s for b in batches for s in slices(b, "ids")):
            own = _ids(part, vocabulary)
            ids, last = np.concatenate(own), _last(part, own)
            for sums, some in zip(total, (ids, ids[np.append(0, last + 1)[:-1]], ids[last]), strict=True):
                sums += np.bincount(some, minlength=vocabulary + 1)
        return total

    counts, starts, ends = (x[:vocabulary] for x in summed(texts.select("ids", "ends"), count))
    model, parts = Attention(counts), np.zeros((vocabulary, PARTS), np.float32)
    context = texts.sparkSession.sparkContext
    for number, share in enumerate(ROUNDS):
        state = context.broadcast(model)  # of a fixed size

        def learn(batches, state=state):
            own, found, n = state.value.copy(), np.zeros((vocabulary, PARTS), np.float32), 0
            for part in (s for b in batches for s in slices(b, "ids")):
                ids = _ids(part, vocabulary)
                own.learn(ids, found)
                n += sum(map(len, ids))
            return [own.learned * n, np.array([n]), found.ravel()]

        few, many = (size * share // sum(ROUNDS) // n + 1 for n in reversed(LEARNED))
        tasks = min(max(context.defaultParallelism, few), many)
        learned, n, found = summed(texts.where(F.col("round") == number).select("ids").coalesce(tasks), learn)
        state.destroy()
        if n[0]:
            model.learned = learned / n[0]
            parts = parts * KEPT + found.reshape(parts.shape)
            model.set_parts(parts)
    return model, (starts + 0.5) / (starts.sum() + 0.5 * vocabulary), (ends + 0.5) / (counts + 1)


def score(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Score (doc_id, text, training): n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words of a text, with A-Z in lower case, and its end. The
    model learns from the rows where ``training`` is true (null counts as
    false). ``base_score`` and ``score`` are base-10 logarithms of the text's
    chance by word counts alone and by the whole model; a word without a letter
    or sign that the tokenizer knows goes by its count. A null text is empty.
    Each row is scored, and learned from, by itself, whether its doc_id or text
    repeats or is null. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    size, texts = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if("training")).first()
    turns = F.array(*[F.lit(i) for i, share in enumerate(ROUNDS) for _ in range(share)])
    turn = F.get(turns, F.pmod(F.xxhash64("doc_id", "text"), F.lit(sum(ROUNDS))).cast("int"))
    code = stored(coded(docs.withColumn("round", turn), tokenizer, size // BUCKET + 1), "coded_texts")
    totals = stored(word_totals(code.where("bucket is not null")), "word_totals")
    known, once, tokens = totals.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("known", "once", "tokens"))).first()
    known, tokens = known + (texts > 0), tokens + texts
    vocabulary, of_texts = subwords(tokenizer).vocabulary, code.where("bucket is null")
    model, starts, ends = fit(of_texts.where("training"), vocabulary, size)
    state = docs.sparkSession.sparkContext.broadcast(  # of a fixed size
        (model, *(np.append(x, 0) for x in (starts, np.log(ends), np.log1p(-ends)))))
    below = tokens + 0.5 * (known + 1)
    end, new = np.log10((texts + 0.5) / below), (once + 0.5) / (tokens + 1)

    def run(own: pa.Table, counted: pa.Table) -> pa.Table:
        model, start_share, log_end, log_inside = state.value
        by_bucket = counted.sort_by("bucket")["counts"].to_pylist()
        counts = np.concatenate([np.zeros(0, np.int64), *(_unpacked(x, np.int64) for x in by_bucket)])
        found = []
        for part in (s for b in own.combine_chunks().to_batches() for s in slices(b, "ids", 1 << 20)):
            numbers = [_unpacked(x, np.int32) for x in part["words"].to_pylist()]
            first = np.cumsum([0, *map(len, numbers)])
            count = counts[np.concatenate(numbers)]
            by_count = (count + 0.5) / below
            coded_texts = _ids(part, vocabulary)
            ids, last = np.concatenate(coded_texts), _last(part, coded_texts)
            mean = by_count.copy()
            if len(ids):
                start = np.append(0, last[:-1] + 1)
                chance = model.log_chances(coded_texts).astype(float)
                share = np.minimum(by_count / np.maximum(start_share[ids[start]], 1e-30), 1)
                begun = share * np.exp(chance[start])
                chance += log_inside[ids]
                chance[last] += log_end[ids[last]] - log_inside[ids[last]]
                mean = np.where(ids[start] < vocabulary, (1 - new) * begun + new * np.exp(np.add.reduceat(chance, start)), by_count)
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (count > 0, np.log10(by_count), np.log10(mean))]
            n_known, base, whole = (s[first[1:]] - s[first[:-1]] for s in sums)
            found.append(pa.table({
                "doc_id": part["doc_id"], "n_tokens": np.diff(first) + 1, "n_known": n_known.astype(np.int64) + (texts > 0),
                "train_tokens": np.full(len(part), tokens), "base_score": base + end, "score": whole + end}))
        return pa.concat_tables(found) if found else pa.schema(
            [("doc_id", own.schema.field("doc_id").type), *((c, pa.int64()) for c in ("n_tokens", "n_known", "train_tokens")),
             ("base_score", pa.float64()), ("score", pa.float64())]).empty_table()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (of_texts.select("block", "doc_id", "words", "ids", "ends").groupBy("block")
            .cogroup(totals.select("block", "bucket", "counts").groupBy("block"))
            .applyInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, "
                               "score double"))
