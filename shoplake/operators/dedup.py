"""Keep one row per key, chosen by an ordering.

``row_number() = 1`` over a window lets Spark insert a partial group limit
before the shuffle, so each task sends at most one row per key and a hot key
does not pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a value): the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def first_over_time(df: DataFrame, keys: Sequence[str], order: Sequence[Column], since: str, until: str) -> DataFrame:
    """The rows that are first in ``order`` for their key at some time, as later rows arrive.

    A row arrives at time ``since`` and is first until before ``until`` (NULL: it still is).
    """
    # One row per key and time leaves each task, so a key repeated very often stays small.
    arrived = keep_first(df, [*keys, since], order)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order, since))
    in_time = Window.partitionBy(*keys).orderBy(since)
    return (arrived.withColumn("_place", place).withColumn("_best", F.min("_place").over(in_time)).where("_place = _best")
            .withColumn(until, F.lead(since).over(in_time)).drop("_place", "_best"))


def asc_nulls_first(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]
