"""Keys and hashes: change hashes, stable surrogate keys and integer date keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.cleaning import col

# Separator between hashed parts; a control character that never occurs in the data.
_UNIT_SEP = "\u001f"


def row_hash(columns: Sequence[str]) -> Column:
    """Lower-case hex MD5 of the columns as text, NULL as '', joined by '||' in list order."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return F.md5(F.concat_ws("||", *parts))


# Marker standing for NULL inside hashed text.
NULL_MARK = "\u2400"


def content_hash(columns: Sequence[str]) -> Column:
    """MD5 of a whole row: each column as text (NULL as a marker), joined by U+001F.

    Uses only casts that SQL engines render alike for strings, integers,
    decimals, booleans and dates, so the value can be reproduced outside Spark.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARK)) for c in columns]
    return F.md5(F.concat_ws(_UNIT_SEP, *parts))


def stable_key(*parts: str | Column) -> Column:
    """A 64-bit key from the given parts, equal across runs and engines' partitionings.

    Each part is rendered as text with a NULL marker before hashing, so
    (NULL, 'x') and ('x', NULL) hash differently.
    """
    rendered = [F.coalesce(col(p).cast("string"), F.lit(NULL_MARK)) for p in parts]
    return F.xxhash64(F.concat_ws(_UNIT_SEP, *rendered))


def date_key(d: str | Column) -> Column:
    """Date to an integer ``yyyyMMdd``; NULL stays NULL."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
