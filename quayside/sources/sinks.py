"""Table sinks: overwrite, partitioned overwrite, append and partition refresh.

Tables live under a warehouse root as ``<root>/<layer>/<name>`` in a
configurable format (Parquet by default). Writes replace data and schema so a
rerun never duplicates rows. Logs and stream state append batch by batch, and a
batch that is written again replaces only its own rows. A text column that partitions a table
stays in its files as it is; the folders are named after a marked copy, since folder
names can't tell blank text from NULL or ``007`` from 7. Row counts of written
tables are read back from the stored files, which Parquet answers from footers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.sql.utils import AnalysisException

#: Names the batch that a row of an appended table came in.
BATCH = "_batch"
#: Starts the names of the copies of text columns that partition a table.
COPY = "_by_"


@dataclass(frozen=True)
class TableStore:
    """A folder of tables, one sub-folder per layer and table."""

    root: str
    fmt: str = "parquet"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Zstandard makes Parquet tables about a third smaller than Spark's default does, in the same time."""
        writer = df.write.format(self.fmt)
        return writer.option("compression", "zstd") if self.fmt == "parquet" else writer

    def read(self, spark: SparkSession, layer: str, name: str,
             schema: StructType | None = None, new_columns: bool = False) -> DataFrame:
        """A stored table; with ``new_columns`` later files may have columns that earlier ones lack."""
        reader = spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        if self.fmt == "parquet" and new_columns:
            reader = reader.option("mergeSchema", "true")
        df = reader.load(self.path(layer, name))
        # Partition columns come back last; restore the declared column order.
        return df.select(*(schema.fieldNames() if schema is not None else _own_columns(df)))

    def columns(self, spark: SparkSession, layer: str, name: str) -> list[str]:
        """The columns that a table has in storage, whatever its readers expect."""
        return _own_columns(spark.read.format(self.fmt).load(self.path(layer, name)))

    def exists(self, spark: SparkSession, layer: str, name: str) -> bool:
        try:
            spark.read.format(self.fmt).load(self.path(layer, name)).schema
            return True
        except AnalysisException:
            return False

    def overwrite(self, df: DataFrame, layer: str, name: str,
                  partition_by: Sequence[str] = (), clustered: bool = False) -> int:
        """Replace a table (data and schema); returns the rows found after the write.

        Tables partitioned by day or month are first clustered on these columns,
        so each task writes few partition folders instead of every task writing
        a small file into every folder. Text columns, such as a status or a
        region, have a handful of values, so their rows are written where they are.
        So are rows that come ``clustered``, read from a table with the same folders.
        """
        rows = _with_copies(df, partition_by) if clustered else cluster_for_write(df, partition_by)
        writer = self._writer(rows).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*_folder_columns(df, partition_by))
        writer.save(self.path(layer, name))
        return self.count(df.sparkSession, layer, name)

    def append(self, df: DataFrame, layer: str, name: str, batch: int | str) -> None:
        """Add a batch of rows to a table, allowing new columns; the same batch again replaces its rows.

        A stop while writing can only affect the batch itself, so repeating it is always safe.
        """
        (self._writer(df.withColumn(BATCH, F.lit(batch))).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).save(self.path(layer, name)))

    def replace_partitions(self, df: DataFrame, layer: str, name: str,
                           partition_by: Sequence[str]) -> None:
        """Rewrite only the partitions present in ``df``; other partitions stay untouched.

        ``df`` must not be lazily derived from the folders it replaces; callers
        checkpoint it first (see ``quayside.operators.merge``).
        """
        (self._writer(cluster_for_write(df, partition_by)).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*_folder_columns(df, partition_by)).save(self.path(layer, name)))

    def add(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> None:
        """Add rows to a table with ``partition_by`` as its folders; its files stay as they are."""
        (self._writer(cluster_for_write(df, partition_by)).mode("append")
         .partitionBy(*_folder_columns(df, partition_by)).save(self.path(layer, name)))

    def swap(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> int:
        """Replace the partitions in ``df``, or a whole table, by rows that may derive from it; returns their number.

        The rows are written aside before any of the table is touched. When a
        stop comes in between, ``recover`` finishes the swap, so no row is lost.
        """
        spark, aside = df.sparkSession, f"{layer}-{name}"
        self._writer(df).mode("overwrite").save(self.path("swaps", aside))
        self._mark(spark, aside, list(partition_by), True)
        return self._finish(spark, layer, name, partition_by)

    def recover(self, spark: SparkSession, layer: str, name: str) -> None:
        """Finish a swap of a table that a stop interrupted; does nothing when there is none."""
        marks = f"{layer}-{name}-state"
        state = self.read(spark, "swaps", marks).first() if self.exists(spark, "swaps", marks) else None
        if state is not None and state.waiting:
            self._finish(spark, layer, name, state.partition_by)

    def _finish(self, spark: SparkSession, layer: str, name: str, partition_by: Sequence[str]) -> int:
        rows = self.read(spark, "swaps", f"{layer}-{name}")
        if partition_by:
            self.replace_partitions(rows, layer, name, partition_by)
        else:
            self.overwrite(rows, layer, name)
        count = rows.count()
        self._mark(spark, f"{layer}-{name}", list(partition_by), False)
        return count

    def _mark(self, spark: SparkSession, aside: str, partition_by: list[str], waiting: bool) -> None:
        # A stop here leaves no mark. That is right: the table is then either untouched or complete.
        state = spark.createDataFrame([(partition_by, waiting)], "partition_by array<string>, waiting boolean")
        self._writer(state.coalesce(1)).mode("overwrite").save(self.path("swaps", f"{aside}-state"))

    def count(self, spark: SparkSession, layer: str, name: str) -> int:
        return self.read(spark, layer, name).count()


def _own_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if not c.startswith(COPY)]


def _folder_columns(df: DataFrame, partition_by: Sequence[str]) -> list[str]:
    return [COPY + c if isinstance(df.schema[c].dataType, StringType) else c for c in partition_by]


def cluster_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring rows of the same partition together before a partitioned write, in one pass over them.

    Each task then writes few partition folders. Adaptive execution cuts a very
    large partition into several tasks and joins small ones. Text columns get
    the marked copies that name the folders. They have a handful of values, so
    rows in folders by text alone stay where they are.
    """
    if not all(isinstance(df.schema[c].dataType, StringType) for c in partition_by):
        df = df.hint("rebalance", *map(F.col, partition_by))
    return _with_copies(df, partition_by)


def _with_copies(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return df.withColumns({COPY + c: F.concat(F.lit("="), F.col(c)) for c in partition_by
                           if isinstance(df.schema[c].dataType, StringType)})
