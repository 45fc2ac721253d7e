"""Landing sources: read raw extracts with their declared schemas.

A landing root holds one table per entity, either as Parquet
(``<root>/<entity>.parquet``, a file or a folder of files) or as a folder of
headed CSV files (``<root>/<entity>``, full and change files together, in
sub-folders or not). Quoted CSV text may hold commas, line breaks and doubled quotes.
Schemas are declared, never inferred, so a drifted file fails loudly or reads
as NULL instead of silently changing types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.sql.utils import AnalysisException

from quayside.sources.schemas import SCHEMAS


#: How headed CSV files are read. A number that can't be read becomes NULL, and its row stays.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "mode": "PERMISSIVE", "recursiveFileLookup": "true"}


@dataclass(frozen=True)
class Landing:
    """Where raw extracts land and in which format ('parquet' or 'csv').

    Without ``blanks``, empty text reads as NULL.
    """

    root: str
    fmt: str = "parquet"
    blanks: bool = True

    @classmethod
    def of(cls, root: str | Landing) -> Landing:
        """The landing of a folder of Parquet tables; a landing stays as it is."""
        return root if isinstance(root, Landing) else cls(root)

    def path(self, entity: str) -> str:
        if self.fmt == "csv":
            return f"{self.root}/{entity}"
        return f"{self.root}/{entity}.{self.fmt}"

    def read(self, spark: SparkSession, entity: str, schema: StructType | None = None) -> DataFrame:
        """Read one entity with its declared schema (or ``schema`` when given)."""
        schema = schema or SCHEMAS[entity]
        reader = spark.read.schema(schema)
        found = (reader.options(**CSV_OPTIONS).csv(self.path(entity)) if self.fmt == "csv"
                 else reader.format(self.fmt).load(self.path(entity)))
        text = [] if self.blanks else [f.name for f in schema if isinstance(f.dataType, StringType)]
        return found.withColumns({c: F.nullif(c, F.lit("")) for c in text}) if text else found

    def files(self, spark: SparkSession, entity: str) -> int:
        """How many files hold an entity."""
        return len(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(self.path(entity)).inputFiles())

    def read_as_found(self, spark: SparkSession, entity: str) -> DataFrame | None:
        """Read one entity with the schema stored in its files; None when it is absent."""
        try:
            if self.fmt == "csv":
                return spark.read.options(**CSV_OPTIONS).csv(self.path(entity))
            return spark.read.format(self.fmt).load(self.path(entity))
        except AnalysisException:
            return None

    def exists(self, spark: SparkSession, entity: str) -> bool:
        return self.read_as_found(spark, entity) is not None
