"""Forecast of the quantity of each product that will be sold next month, for purchasing.

Each product has its own model: exponential smoothing of its monthly quantities. How fast the
level follows new months is fitted per product, by the errors of forecasting each of its past
months from the months before. A series has one number per month, so a product's model is one
expression over a short array, and all products are fitted at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from shoplake.functions.time import month_bucket, ts_literal

# Shares of a month's error that may move the level.
STEPS = (0.05, 0.1, 0.2, 0.35, 0.5, 0.75, 1.0)


def monthly_demand(sales: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Per product, its quantities in every full month since its first sale (``demand``), up to the month before ``as_of``.

    ``sales`` are deduplicated staged sales. Returns are not demand; months without sales count as 0.
    """
    this_month = month_bucket(ts_literal(as_of))
    sold = (sales.where("quantity > 0 and product_id is not null").select("product_id", month_bucket("dt_ordered").alias("month"), "quantity")
            .where(F.col("month") < this_month).groupBy("product_id", "month").agg(F.sum(F.col("quantity").cast("double")).alias("quantity")))
    by_month = sold.groupBy("product_id").agg(F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "quantity"))).alias("sold"))
    months = F.sequence("first", F.add_months(this_month, -1), F.expr("interval 1 month"))
    return by_month.select("product_id", F.transform(months, lambda m: F.coalesce(F.col("sold")[m], F.lit(0.0))).alias("demand"))


def next_quantity(demand: Column) -> Column:
    """The forecast for the month after a series, by the step that served its past months best."""
    def follow(step: Column) -> Column:
        start = F.struct(F.lit(0.0).alias("errors"), F.get(demand, F.lit(0)).alias("level"))
        return F.aggregate(F.slice(demand, 2, F.greatest(F.size(demand) - 1, F.lit(0))), start, lambda state, sold: F.struct(
            (state["errors"] + F.abs(sold - state["level"])).alias("errors"),
            (state["level"] + step * (sold - state["level"])).alias("level")))

    return F.array_min(F.transform(F.array(*map(F.lit, STEPS)), follow))["level"]


def backtest(demand: DataFrame, months: int = 3) -> DataFrame:
    """Forecasts of each product's last ``months`` months, each from the months before it alone.

    Returns product_id, months_ago, actual, forecast, and last_month, the plain guess that nothing
    changes. Products without a month before are left out.
    """
    ago = demand.withColumn("months_ago", F.explode(F.sequence(F.lit(1), F.lit(months)))).where(F.size("demand") > F.col("months_ago"))
    known = ago.withColumn("known", F.slice("demand", F.lit(1), F.size("demand") - F.col("months_ago")))
    return known.select("product_id", "months_ago", F.get("demand", F.size("known")).alias("actual"),
                        next_quantity(F.col("known")).alias("forecast"), F.element_at("known", -1).alias("last_month"))


def demand_forecast(sales: DataFrame, as_of: str | dt.datetime, months: int = 3) -> DataFrame:
    """Each product's forecast for the month of ``as_of``, the first that is not over.

    ``usual_error`` is how far the forecasts of the last ``months`` months were off on average, and
    ``last_month_error`` how far the guess that nothing changes was; NULL for new products.
    """
    demand = monthly_demand(sales, as_of)
    off = lambda guess: F.avg(F.abs(F.col("actual") - F.col(guess)))
    errors = backtest(demand, months).groupBy("product_id").agg(off("forecast").alias("usual_error"), off("last_month").alias("last_month_error"))
    return demand.join(errors, "product_id", "left").select(
        "product_id", month_bucket(ts_literal(as_of)).alias("forecast_month"), F.round(next_quantity(F.col("demand")), 2).alias("quantity"),
        F.element_at("demand", -1).alias("last_month"), "usual_error", "last_month_error")
