"""Repeatable pseudo-random draws that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def uniform_int(seed: int, field: str, row_id: Column | str, low: int | Column, high: int | Column) -> Column:
    """Whole number in [low, high], both ends included, from a hash of (seed, field, row id).

    The draw is a pure function of its inputs, so the same seed gives the same
    value however rows are split across tasks; different fields are independent.
    """
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    low_c = low if isinstance(low, Column) else F.lit(low)
    high_c = high if isinstance(high, Column) else F.lit(high)
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(field), rid.cast("bigint"))
    span = (high_c - low_c + F.lit(1)).cast("bigint")
    return (low_c + F.pmod(h, span)).cast("bigint")
