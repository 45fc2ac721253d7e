"""Derived attributes: bands, code lookups, labels and rounded percentages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.cleaning import col


def band(c: str | Column, thresholds: Sequence[tuple[object, str]], default: str,
         op: str = ">=", null_label: str | None = None) -> Column:
    """First matching threshold wins; anything unmatched gets ``default``.

    ``op`` is '>=' (value at least the threshold) or '<=' (value at most it).
    NULL falls to ``default`` unless ``null_label`` names its own label.
    """
    c = col(c)
    expr = F.when(c.isNull(), null_label) if null_label is not None else None
    for limit, label in thresholds:
        cond = c >= limit if op == ">=" else c <= limit
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def code_lookup(c: str | Column, mapping: dict[str, int], default: int) -> Column:
    """Map category text to an integer code; unmatched and NULL give ``default``."""
    c = col(c)
    expr = None
    for key, code in mapping.items():
        expr = F.when(c == key, code) if expr is None else expr.when(c == key, code)
    return expr.otherwise(default).cast("int")


def join_non_null(sep: str, *cols: str | Column) -> Column:
    """Join the non-NULL parts with ``sep``; all NULL gives ''."""
    return F.concat_ws(sep, *[col(c) for c in cols])


def pct(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole rounded half up to 2 decimals; NULL when whole is 0 or NULL."""
    # In whole hundredths, since a decimal quotient would be rounded before it is rounded to 2 places.
    p, w = col(part).cast("decimal(28,4)"), F.nullif(col(whole).cast("decimal(28,4)"), F.lit(0))
    hundredths = F.call_function("div", F.abs(p) * 20000 + F.abs(w), F.abs(w) * 2)
    return F.signum(p) * F.signum(w) * hundredths / F.lit(100.0)
