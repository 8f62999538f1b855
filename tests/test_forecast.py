"""Demand forecasts beat the guess that nothing changes, on months they have not seen."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.plans import forecast, from_tables
from shoplake.plans.models import SalesModels
from tests.helpers import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_beats_last_month_on_held_out_months(spark, scale):
    m = SalesModels.from_tables(spark, data_dir(scale))
    tried = forecast.backtest(forecast.monthly_demand(m.dedup_sales, m.as_of), months=6)
    off = lambda guess: F.sum(F.abs(F.col("actual") - F.col(guess)))
    model, plain = tried.agg(off("forecast"), off("last_month")).first()
    assert model < 0.95 * plain


def test_series_and_forecasts(spark):
    sale = lambda product, month, quantity: (product, dt.datetime(2026, month, 9), quantity)
    rows = [sale(1, m, 5) for m in (1, 2, 3, 4, 5)] + [sale(2, m, 10 * m) for m in range(1, 7)] + [
        sale(3, 5, 4), sale(3, 5, -4), sale(3, 7, 99), sale(None, 5, 1), sale(4, 6, 8), (4, None, 3), sale(5, 6, -1), (6, dt.datetime(2025, 7, 1), 6)]
    sales = spark.createDataFrame(rows, "product_id long, dt_ordered timestamp_ntz, quantity long")
    series = {r.product_id: r.demand for r in forecast.monthly_demand(sales, "2026-07-15 00:00:00").collect()}
    assert series == {1: [5, 5, 5, 5, 5, 0], 2: [10, 20, 30, 40, 50, 60], 3: [4, 0], 4: [8], 6: [6, *[0] * 11]}
    got = {r.product_id: r for r in forecast.demand_forecast(sales, "2026-07-15 00:00:00").collect()}
    assert set(got) == set(series) and {r.forecast_month for r in got.values()} == {dt.date(2026, 7, 1)}
    assert got[2].quantity == 60 and got[4].quantity == 8 and got[4].usual_error is None and got[6].quantity == 0
    assert all(r.quantity >= 0 for r in got.values())
    assert forecast.demand_forecast(sales.limit(0), "2026-07-15 00:00:00").count() == 0


def test_every_product_sold_has_a_forecast(spark):
    got = from_tables.demand_forecast(spark, data_dir("odd")).collect()
    assert got and len({r.product_id for r in got}) == len(got)
