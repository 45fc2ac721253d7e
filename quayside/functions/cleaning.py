"""Column cleaning rules: typing, normalising and repairing raw text.

Every rule is a built-in Spark expression, so cleaning stays inside whole-stage
codegen and a cleaner is a single projection. No rule drops a row; a NULL input
stays NULL unless the rule says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text shapes accepted by the date and timestamp parsers.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flag(c: str | Column) -> Column:
    """True only when the upper-cased text is exactly ``TRUE``; NULL and anything else are false."""
    return F.coalesce(F.upper(col(c)) == F.lit("TRUE"), F.lit(False))


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing spaces (not tabs)."""
    return F.trim(col(c))


def title(c: str | Column) -> Column:
    """Trim, lower-case, then capitalise each space-separated word ('ULCV' -> 'Ulcv')."""
    return F.initcap(F.trim(col(c)))


def upper(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def lower(c: str | Column) -> Column:
    return F.lower(F.trim(col(c)))


def parse_date(c: str | Column) -> Column:
    """A date when the text is exactly ``yyyy-MM-dd`` naming a real day, else NULL."""
    c = col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def parse_timestamp(c: str | Column) -> Column:
    """A timestamp when the text is exactly ``yyyy-MM-dd'T'HH:mm:ss'Z'``, read as UTC, else NULL.

    The trailing ``Z`` is parsed as a zero offset, so the instant is right
    whatever the session time zone is. A cast reads text of this shape like a
    parser with a pattern does, several times faster.
    """
    c = col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.to_date(F.to_utc_timestamp(col(ts), F.current_timezone()))


def utc_text_to_timestamp(c: str | Column) -> Column:
    """Read extract stamps such as ``2024-03-15T08:30:00Z`` (or with a space) as UTC instants."""
    c = col(c)
    return F.try_to_timestamp(F.regexp_replace(F.trim(c), " ", "T"), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def null_non_positive(c: str | Column) -> Column:
    """Zero or negative becomes NULL."""
    c = col(c)
    return F.when(c > 0, c)


def null_negative(c: str | Column) -> Column:
    """Negative becomes NULL; zero survives."""
    c = col(c)
    return F.when(c >= 0, c)


def null_outside(c: str | Column, lo, hi) -> Column:
    """NULL unless ``lo <= c <= hi``."""
    c = col(c)
    return F.when(c.between(lo, hi), c)


def floor_at_zero(c: str | Column) -> Column:
    """Negative becomes 0; NULL stays NULL."""
    c = col(c)
    return F.when(c < 0, F.lit(0)).otherwise(c)


def fill_unknown(c: str | Column) -> Column:
    """Title-case, then NULL becomes 'Unknown' (blank text stays '')."""
    return F.coalesce(title(c), F.lit("Unknown"))


def absolute(c: str | Column) -> Column:
    """Magnitude; NULL when it does not fit the type (the smallest integer)."""
    c = col(c)
    return F.when(c < 0, F.try_subtract(F.lit(0), c)).otherwise(c)


def was_negative(c: str | Column) -> Column:
    """True when the original value was negative; NULL gives false."""
    return F.coalesce(col(c) < 0, F.lit(False))


def null_unless_after(end: str | Column, start: str | Column) -> Column:
    """``end`` on or before ``start`` becomes NULL; a NULL start keeps ``end``."""
    end, start = col(end), col(start)
    return F.when(end <= start, F.lit(None)).otherwise(end)


def flag_date_order(start: str | Column, end: str | Column) -> Column:
    """True when both dates exist and ``end`` is on or before ``start``."""
    return F.coalesce(col(end) <= col(start), F.lit(False))
