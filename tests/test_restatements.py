"""Restated revenue: hand-worked cases, and the last close against the deduplicated months."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.operators.joins import small_side
from shoplake.plans import from_tables
from shoplake.plans.restatements import revenue_restatements
from tests.helpers import data_dir, diff, duckdb_rows
from shoplake.plans.reference_sql import reference_sql


def test_matches_reference_and_last_close(spark):
    folder = data_dir("odd")
    got = from_tables.revenue_restatements(spark, folder).cache()
    assert not diff(got.collect(), duckdb_rows(folder, reference_sql("revenue_restatements")))
    last = got.agg(F.max("close_month")).first()[0]
    final = got.where(F.col("close_month") == F.lit(last)).select("order_month", "total_revenue")
    assert not diff(final.collect(), from_tables.monthly_revenue_dedup(spark, folder).collect())


def test_a_month_can_change_vanish_and_return(spark):
    day = lambda m, d=5: dt.datetime(2026, m, d)
    columns = ("sales_id long, product_id long, cust_id long, qty long, unit_price decimal(10,2), total_amt decimal(10,2), "
               "sale_date timestamp_ntz, updated_at timestamp_ntz, extracted_at timestamp_ntz")
    row = lambda sale, product, qty, sold, updated, landed: (sale, product, None, qty, None, None, sold, updated, landed)
    sales = spark.createDataFrame([
        row(1, 7, 2, day(1), day(1), day(1)),      # moved to February by a correction, then back
        row(1, 7, 2, day(2), day(2), day(2)),
        row(1, 7, 3, day(1), day(4), day(4)),
        row(1, 7, 9, day(1), day(1), day(5)),      # landed late, but older than what counts already
        row(2, None, 1, None, None, day(2)),       # no product, no date: revenue unknown
        row(3, 7, None, None, None, day(4)),
        row(4, 7, 1, None, day(4), day(5))], columns)
    prices = spark.createDataFrame([(7, Decimal("10.00"))], "product_id long, price decimal(10,2)")
    got = {(r.order_month and r.order_month.month, r.close_month.month): (r.total_revenue and int(r.total_revenue), r.change if r.change is None else int(r.change))
           for r in revenue_restatements(sales, small_side(prices)).collect()}
    assert got == {(1, 1): (20, None), (2, 2): (20, None), (None, 2): (None, None), (1, 4): (30, None), (None, 4): (None, None),
                   (1, 5): (30, 0), (None, 5): (10, None)}
    assert revenue_restatements(sales.limit(0), small_side(prices)).count() == 0
