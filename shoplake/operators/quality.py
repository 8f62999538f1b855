"""Data tests that return offending rows or counts, and source freshness.

Counting tests over one relation take a single aggregated scan each: every
column's count is computed in one ``agg`` and then unpivoted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from shoplake.functions.time import epoch_rescale, seconds_between, ts_literal
from shoplake.operators.joins import join_small

# Freshness limits in seconds: warn after 30 days, error after 90 days.
WARN_AFTER_SECONDS = 30 * 24 * 3600
ERROR_AFTER_SECONDS = 90 * 24 * 3600

# Accepted range of quantities and amounts in the sales fact, both ends included.
RANGE_MIN = 0
RANGE_MAX = 99_999_999_999_999


def _unpivot(df: DataFrame, names: Sequence[str], key: str, value: str) -> Column:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return F.expr(f"stack({len(names)}, {pairs}) as ({key}, {value})")


def null_rows(relation: DataFrame, relation_name: str, columns: Sequence[str]) -> DataFrame:
    """(relation, column_name, total_rows, null_rows) for each column, in one scan."""
    counts = relation.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    return counts.select(
        F.lit(relation_name).alias("relation"),
        F.col("_total").cast("bigint").alias("total_rows"),
        _unpivot(counts, columns, "column_name", "null_rows"),
    ).select("relation", "column_name", "total_rows", F.col("null_rows").cast("bigint"))


def not_null_report(tests: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """One row per (relation, column) test: null_rows and passed."""
    out = None
    for relation, name, columns in tests:
        part = null_rows(relation, name, columns).select(
            "relation", "column_name", "null_rows", (F.col("null_rows") == 0).alias("passed"))
        out = part if out is None else out.unionByName(part)
    return out


def relation_failures(relation: DataFrame, relation_name: str, not_null: Sequence[str] = (),
                      in_range: Sequence[str] = (), negative: Sequence[str] = (),
                      low=RANGE_MIN, high=RANGE_MAX) -> DataFrame:
    """Failure counts of several column tests on one relation, taken in a single scan.

    Returns (test_name, relation, column_name, failures) with one row per test:
    not_null (NULL rows), accepted_range (values outside [low, high], NULL passes)
    and assert_negative_revenue (values below zero, NULL passes).
    """
    tests = ([("not_null", c, F.col(c).isNull()) for c in not_null]
             + [("accepted_range", c, ~F.col(c).between(low, high)) for c in in_range]
             + [("assert_negative_revenue", c, F.col(c) < 0) for c in negative])
    counts = relation.agg(*[F.count_if(cond).alias(f"t{i}") for i, (_, _, cond) in enumerate(tests)])
    rows = ", ".join(f"'{name}', '{col}', `t{i}`" for i, (name, col, _) in enumerate(tests))
    return counts.select(
        F.expr(f"stack({len(tests)}, {rows}) as (test_name, column_name, failures)")
    ).select("test_name", F.lit(relation_name).alias("relation"), "column_name",
             F.col("failures").cast("bigint"))


def out_of_range(df: DataFrame, key: str, columns: Sequence[str], low=RANGE_MIN, high=RANGE_MAX) -> DataFrame:
    """(key, column_name, value) for each value outside [low, high]; NULL passes."""
    long = df.select(
        key,
        F.expr("stack({}, {}) as (column_name, value)".format(
            len(columns), ", ".join(f"'{c}', CAST(`{c}` AS DECIMAL(38,2))" for c in columns))),
    )
    return long.where(~F.col("value").between(low, high))


def negative_values(df: DataFrame, key: str, column: str) -> DataFrame:
    """Rows whose ``column`` is below zero, as (key, column)."""
    return df.where(F.col(column) < 0).select(key, column)


def orphans(child: DataFrame, parent: DataFrame, key: str, child_cols: Sequence[str]) -> DataFrame:
    """Child rows whose non-NULL key names no parent row (duplicates each reported)."""
    parent_keys = parent.where(F.col(key).isNotNull()).select(key).distinct()
    missing = join_small(child.where(F.col(key).isNotNull()).select(*child_cols), parent_keys, key, "left_anti")
    return missing.select(*child_cols)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys on more than one row, with their number of rows."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def freshness_status(age_seconds: Column) -> Column:
    """pass up to 30 days, warn up to 90 days, error beyond or when unknown."""
    return (
        F.when(age_seconds.isNull(), "error")
        .when(age_seconds <= WARN_AFTER_SECONDS, "pass")
        .when(age_seconds <= ERROR_AFTER_SECONDS, "warn")
        .otherwise("error")
    )


def source_freshness(sources: Sequence[tuple[str, DataFrame]], loaded_at: str = "updated_at",
                     as_of: str | dt.datetime = "2026-07-15 00:00:00") -> DataFrame:
    """Per source: newest loaded_at, its age in seconds at as_of, and pass/warn/error."""
    out = None
    for name, df in sources:
        part = df.agg(F.max(loaded_at).alias("max_loaded_at")).select(
            F.lit(name).alias("source_name"),
            "max_loaded_at",
            seconds_between("max_loaded_at", ts_literal(as_of)).cast("bigint").alias("age_seconds"),
        )
        out = part if out is None else out.unionByName(part)
    return out.withColumn("status", freshness_status(F.col("age_seconds")))


def rescaled_freshness(sources: Sequence[tuple[str, DataFrame]], loaded_at: str = "updated_at",
                       as_of: str | dt.datetime = "2026-07-15 00:00:00") -> DataFrame:
    """Freshness of the epoch-rescaled loaded-at time (seconds read as microseconds)."""
    out = None
    for name, df in sources:
        part = df.agg(F.max(epoch_rescale(loaded_at)).alias("max_loaded_at")).select(
            F.lit(name).alias("source_name"), "max_loaded_at")
        out = part if out is None else out.unionByName(part)
    age = seconds_between("max_loaded_at", ts_literal(as_of))
    return out.withColumn("status", freshness_status(age))


class FreshnessError(RuntimeError):
    """A source is older than its error limit (or has no loaded-at time)."""


def require_fresh(freshness: DataFrame) -> None:
    """Raise FreshnessError when any source has status error."""
    failing = [r["source_name"] for r in freshness.where(F.col("status") == "error").select("source_name").collect()]
    if failing:
        raise FreshnessError(f"sources past their freshness limit: {', '.join(sorted(failing))}")
