"""Checks on the landing extracts themselves: presence, files and declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.landing import Landing
from quayside.sources.schemas import CHANGING_ENTITIES, ENTITIES, SCHEMAS


def landing_manifest(spark: SparkSession, root: str, entities: Sequence[str] = tuple(ENTITIES)) -> DataFrame:
    """Per expected entity: present or not, rows, and distinct landing files that fed it.

    Absent entities still get a row (not present, zero rows, zero files).
    Each present table is scanned once with one aggregate.
    """
    landing = Landing.of(root)
    parts = []
    for entity in entities:
        df = landing.read_as_found(spark, entity)
        if df is None:
            parts.append(spark.range(1).select(F.lit(entity).alias("entity"),
                                               F.lit(0).cast("long").alias("row_count"),
                                               F.lit(0).cast("long").alias("file_count")))
            continue
        files = (F.count_distinct("_source_file") if "_source_file" in df.columns
                 else F.lit(0).cast("long"))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), files.alias("file_count"))
                     .select(F.lit(entity).alias("entity"), "row_count", "file_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("entity", (F.col("row_count") > 0).alias("is_present"), "row_count",
                      F.col("file_count").cast("long").alias("file_count"))


def source_file_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows per entity and landing file, with the entity's file count.

    Each table is grouped by file (partial aggregation per task), then a
    window over the tiny per-file result gives the per-entity file count.
    """
    landing = Landing.of(root)
    parts = []
    for entity in ENTITIES:
        df = landing.read(spark, entity)
        parts.append(df.groupBy(F.col("_source_file").alias("source_file"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(entity).alias("entity"), "source_file", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    files = F.count("source_file").over(_by_entity())
    return out.select("entity", "source_file", "rows", files.alias("files_for_entity"),
                      F.col("entity").isin(*CHANGING_ENTITIES).alias("expects_changes"))


def _by_entity():
    from pyspark.sql import Window
    return Window.partitionBy("entity")


def schema_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Compare each extract's stored columns and types with the declared schema.

    Only file metadata is read; no rows are scanned.
    """
    landing = Landing.of(root)
    rows = []
    for entity in ENTITIES:
        declared = {f.name: f.dataType.simpleString() for f in SCHEMAS[entity].fields}
        df = landing.read_as_found(spark, entity)
        found = {f.name: f.dataType.simpleString() for f in df.schema.fields} if df is not None else {}
        for name in list(declared) + [n for n in found if n not in declared]:
            d, f = declared.get(name), found.get(name)
            status = ("MISSING" if f is None else "UNEXPECTED" if d is None
                      else "OK" if d == f else "TYPE_MISMATCH")
            rows.append((entity, name, d, f, status))
    # One row per column of nine schemas: a small table built from metadata.
    return spark.createDataFrame(rows, "table_name string, column_name string, "
                                       "declared_type string, found_type string, status string")
