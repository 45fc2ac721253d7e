"""Column -> Column helpers built only from Spark built-in functions."""

from quayside.functions.cleaning import (
    absolute,
    fill_unknown,
    flag_date_order,
    floor_at_zero,
    lower,
    null_negative,
    null_non_positive,
    null_outside,
    null_unless_after,
    parse_date,
    parse_flag,
    parse_timestamp,
    title,
    trim_spaces,
    upper,
    utc_date,
    utc_text_to_timestamp,
    was_negative,
)
from quayside.functions.derive import band, code_lookup, join_non_null, pct
from quayside.functions.keys import content_hash, date_key, row_hash, stable_key

__all__ = [
    "absolute", "band", "code_lookup", "content_hash", "date_key", "fill_unknown",
    "flag_date_order", "floor_at_zero", "join_non_null", "lower", "null_negative",
    "null_non_positive", "null_outside", "null_unless_after", "parse_date", "parse_flag",
    "parse_timestamp", "pct", "row_hash", "stable_key", "title", "trim_spaces", "upper",
    "utc_date", "utc_text_to_timestamp", "was_negative",
]
