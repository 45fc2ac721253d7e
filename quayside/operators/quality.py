"""Data-quality rules evaluated as Spark aggregates.

A ``Check`` names one measurement (an aggregate Column over a table, or a
one-row DataFrame computed by its own grouping or join), a pass predicate
over the measured value and how it is reported. All row-level checks of one
table are fused into a single aggregate, so each table is scanned once per
run, and the results come out as rows of a small DataFrame:

    run_id, run_timestamp, layer, table, check_name, description, severity,
    status, actual_value, expected_value, unit   (all strings)

``status`` is 'PASS', or the check's severity when it fails.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["run_id", "run_timestamp", "layer", "table", "check_name", "description",
                  "severity", "status", "actual_value", "expected_value", "unit"]

# Checks that are logged but never stop a run.
NON_GATING = ("no_date_gaps", "revenue_reasonableness")


@dataclass
class Check:
    layer: str
    table: str
    name: str
    description: str
    severity: str
    expected: str
    unit: str
    metric: Column | None = None            # aggregate over the table
    metric_df: DataFrame | None = None      # one row, column 'value'
    passes: Callable[[Column], Column] = field(default=lambda v: v == 0)
    render: Callable[[Column], Column] = field(default=lambda v: v.cast("string"))


def zero(v: Column) -> Column:
    return F.coalesce(v == 0, F.lit(False))


def at_least(n) -> Callable[[Column], Column]:
    return lambda v: F.coalesce(v >= n, F.lit(False))


def above(n) -> Callable[[Column], Column]:
    return lambda v: F.coalesce(v > n, F.lit(False))


def at_most(n) -> Callable[[Column], Column]:
    return lambda v: F.coalesce(v <= n, F.lit(False))


def count_rows() -> Column:
    return F.count(F.lit(1))


def count_where(pred: Column) -> Column:
    return F.count_if(F.coalesce(pred, F.lit(False)))


def surplus_rows(*keys: str) -> Column:
    """Rows minus distinct keys, a NULL key counting as one value."""
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def _result_struct(check: Check, value: Column) -> Column:
    status = F.when(check.passes(value), F.lit("PASS")).otherwise(F.lit(check.severity))
    return F.struct(
        F.lit(check.layer).alias("layer"), F.lit(check.table).alias("table"),
        F.lit(check.name).alias("check_name"), F.lit(check.description).alias("description"),
        F.lit(check.severity).alias("severity"), status.alias("status"),
        check.render(value).alias("actual_value"), F.lit(check.expected).alias("expected_value"),
        F.lit(check.unit).alias("unit"),
    )


def evaluate(tables: Sequence[tuple[DataFrame | None, Sequence[Check]]], run_id: str,
             run_timestamp: str) -> DataFrame:
    """Evaluate every check; one aggregate per table plus one per standalone metric."""
    parts: list[DataFrame] = []
    for df, checks in tables:
        fused = [c for c in checks if c.metric is not None]
        alone = [c for c in checks if c.metric is None]
        if fused:
            agg = df.agg(*[c.metric.alias(f"m{i}") for i, c in enumerate(fused)])
            parts.append(agg.select(F.inline(F.array(*[
                _result_struct(c, F.col(f"m{i}")) for i, c in enumerate(fused)]))))
        for c in alone:
            parts.append(c.metric_df.select(F.inline(F.array(_result_struct(c, F.col("value"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(run_id).alias("run_id"), F.lit(run_timestamp).alias("run_timestamp"),
                      *RESULT_COLUMNS[2:])


def gate(results: DataFrame) -> DataFrame:
    """Fatal failures that must stop a run."""
    return (results.where((F.col("status") == "FATAL") & ~F.col("check_name").isin(*NON_GATING))
            .select("layer", "table", "check_name", "expected_value", "actual_value", "run_id"))


def summary(results: DataFrame) -> DataFrame:
    """One row per run with totals and an overall verdict."""
    agg = results.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "WARNING").alias("warnings"),
        F.count_if(F.col("status") == "FATAL").alias("fatals"),
    )
    verdict = (F.when((F.col("warnings") == 0) & (F.col("fatals") == 0), "CLEAN")
               .when(F.col("fatals") == 0, "WARNINGS PRESENT").otherwise("FATAL FAILURES"))
    return agg.withColumn("verdict", verdict)


def trend(log: DataFrame) -> DataFrame:
    """Per logged run, checks passed, warned and failed, in time order."""
    return (log.groupBy("run_id", "run_timestamp").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "WARNING").alias("warnings"),
        F.count_if(F.col("status") == "FATAL").alias("fatals"),
    ).orderBy("run_timestamp", "run_id"))


def failures(log: DataFrame, run_id: str) -> DataFrame:
    """Failed and warned checks of one run, FATAL before WARNING."""
    return (log.where((F.col("run_id") == run_id) & (F.col("status") != "PASS"))
            .select("severity", "layer", "table", "check_name", "actual_value", "expected_value", "unit")
            .orderBy("severity", "layer", "table", "check_name"))


class QualityGateError(RuntimeError):
    """Raised after logging when a gating fatal check failed."""
