"""Money columns: decimal(10,2) amounts, revenue and price tiers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from shoplake.schemas import AMOUNT, MONEY

# Price tier bounds: below LOW_BELOW is Low, below MEDIUM_BELOW is Medium,
# everything else (including a missing price) is High.
LOW_BELOW = 20
MEDIUM_BELOW = 100


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """Round half up to 2 places as decimal(10,2); NULL when it does not fit (or NaN/inf)."""
    return _c(c).try_cast(MONEY)


def money_or_zero(c: Column | str) -> Column:
    """NULL becomes 0.00; other values are cast to decimal(10,2)."""
    return F.coalesce(_c(c), F.lit(0)).cast(MONEY)


def line_revenue(quantity: Column | str, price: Column | str) -> Column:
    """Exact quantity × price as decimal(38,2); NULL if either side is NULL."""
    return (_c(quantity).cast("decimal(30,0)") * _c(price)).cast(AMOUNT)


def price_level(price: Column | str) -> Column:
    """Low under 20, Medium under 100, otherwise High (a NULL price is High)."""
    p = _c(price)
    return (
        F.when(p < LOW_BELOW, F.lit("Low"))
        .when(p < MEDIUM_BELOW, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )
