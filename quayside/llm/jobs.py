"""Jobs over the text tables of a folder: each applies one operator to its whole table.

``folder`` holds the Parquet tables documents, embeddings, pages, benchmark,
labels and conversations. Tokenizer files are taken from the folder that the
environment variable TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    clusters,
    decontamination,
    disclosure,
    embeddings,
    language_model,
    near_duplicates,
    packing,
    periodic,
    quality,
    token_files,
    wrappers,
)
from quayside.llm.tables import stored
from quayside.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place every document, cut into pieces where needed, in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer(tokenizer, "byte_bpe_50k.json"))


def token_files_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, in order of doc_id, and report what they hold."""
    path = new_run_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), _tokenizer(tokenizer, "word_bpe_49k.json"), path)
    return token_files.read_tokens(spark, path)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share four fifths of their runs of four words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), size=4)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a third of the doc_ids is held out of the training."""
    docs, held_out = _table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs, quality.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def text_likelihood(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Score every document with a language model that learns from four fifths of the doc_ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = _table(spark, folder, "documents").withColumn("training", ~held_out)
    scored = language_model.score(docs, _tokenizer(tokenizer, "word_bpe_49k.json"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_equal_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of the same label whose cosine is 0.93 or more."""
    return embeddings.near_equal(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.main_texts(_table(spark, folder, "pages"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, or words that give it away: counts, all spans, and a digest.

    Spans are ``kind:start:end`` in characters, by start and then by kind.
    """
    kinds = [*disclosure.PATTERNS, "term"]

    def placed(kind: str):
        return F.transform(kind, lambda m: F.struct(
            m["start"].alias("start"), F.lit(kinds.index(kind)).alias("kind"),
            F.concat_ws(":", F.lit(kind), m["start"], m["end"]).alias("span")))

    def listed(some: list[str]):
        spans = F.concat(*map(placed, some))
        return F.array_join(F.transform(F.array_sort(spans), lambda s: s["span"]), ",")

    found = disclosure.sanitised(_table(spark, folder, "documents"))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in disclosure.PATTERNS),
                        F.sha2(listed(kinds[:-1]), 256).alias("base_sha256"), listed(kinds).alias("spans"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the embeddings after five rounds, with each cluster's inertia and its centroid's digest."""
    found = stored(clusters.clustered(_table(spark, folder, "embeddings"), clusters=40, rounds=5, size=64, seed=2), "clusters")
    # A row for each cluster, so small enough to broadcast.
    sums = found.groupBy(F.col("cluster").alias("of")).agg(
        F.sum("distance").alias("cluster_inertia"), F.sha2(F.array_join(F.first("centroid"), ","), 256).alias("centroid_sha256"))
    total = F.lit(sums.agg(F.sum("cluster_inertia")).first()[0]).cast("long")
    return found.join(F.broadcast(sums), F.col("cluster") == F.col("of")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Periodic stretches of words in documents: their number, the one with most periods, and digests of all results."""
    found = periodic.collapsed(docs)

    def more_periods(a, b):
        by_exponent = b["length"] * a["period"] - a["length"] * b["period"]
        first = F.when(by_exponent != 0, by_exponent).when(a["start"] != b["start"], a["start"] - b["start"])
        return F.signum(first.otherwise(a["period"] - b["period"])).cast("int")

    best = F.get(F.array_sort("runs", more_periods), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
