"""Business metrics: a named sum sliced by any subset of dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def metric(df: DataFrame, measure: str, name: str, dimensions: Sequence[str] = (),
           aliases: dict[str, str] | None = None) -> DataFrame:
    """Sum of non-NULL ``measure`` per distinct dimension values (NULL is a group).

    ``aliases`` maps a dimension name a user may ask for to the column holding it,
    such as ``month`` for ``order_month``. With no dimensions the result is one row.
    """
    aliases = aliases or {}
    dims = [F.col(aliases.get(d, d)).alias(d) for d in dimensions]
    total = F.sum(measure).cast("decimal(38,2)").alias(name)
    return df.groupBy(*dims).agg(total) if dims else df.agg(total)


def metric_totals(measures: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """One row holding each (relation, measure, name) summed with no dimension.

    The relations are stacked as (name, value) pairs and folded by one aggregate,
    so no join between them is needed.
    """
    stacked = None
    for df, measure, name in measures:
        part = df.select(F.lit(name).alias("_metric"), F.col(measure).cast("decimal(38,2)").alias("_value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.agg(*[
        F.sum(F.when(F.col("_metric") == name, F.col("_value"))).cast("decimal(38,2)").alias(name)
        for _, _, name in measures
    ])
