"""Joins against a small side whose size is checked before it is broadcast.

A broadcast join never shuffles the large side, so a hot key on that side
(one product may carry a third of all sales) costs nothing extra. The small
side is first written once as Parquet under the shared checkpoint folder (so
it is computed once, survives executor loss and cuts lineage) and its rows are
counted from the file footers. Only when the count is within ``max_rows`` is
it broadcast; beyond that the join is left to a shuffle join, where adaptive
execution splits skewed partitions of the large side.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, functions as F

from shoplake.session import scratch_dir

# Largest small side, in rows, that is broadcast. Small sides are pruned to a
# few narrow columns before the check, so this stays far below executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute ``df`` once, write it to the shared checkpoint folder and read it back."""
    return materialize_counted(df, purpose)[0]


def materialize_counted(df: DataFrame, purpose: str = "stage", **counts: Column) -> tuple[DataFrame, dict]:
    """Like ``materialize``, also returning row counts observed during the same write.

    The result holds ``rows`` (all rows) plus one entry per keyword aggregate, for
    example ``rejected=F.count_if(...)``; no separate counting job is run.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    observation = Observation(f"{purpose}-{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.lit(1)).alias("rows"), *[agg.alias(name) for name, agg in counts.items()]]
    df.observe(observation, *metrics).write.parquet(path)
    return spark.read.parquet(path), dict(observation.get)


@dataclass(frozen=True)
class SmallSide:
    """A materialized relation and whether it is small enough to broadcast."""

    df: DataFrame
    fits: bool

    def for_join(self) -> DataFrame:
        return F.broadcast(self.df) if self.fits else self.df


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, write: bool = True) -> SmallSide:
    """Check a would-be broadcast side's row count against ``max_rows``.

    With ``write`` the side is first materialized; pass ``write=False`` when it is
    a filter or projection of an already materialized (or cheap) relation.
    """
    if write:
        small, counts = materialize_counted(df, "small-side")
        return SmallSide(small, counts["rows"] <= max_rows)
    return SmallSide(df, df.count() <= max_rows)


def join_small(large: DataFrame, small: DataFrame | SmallSide, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only after its size is checked."""
    side = small if isinstance(small, SmallSide) else small_side(small, max_rows)
    return large.join(side.for_join(), on, how)
