"""Customer and price reports on hand-worked sales made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake.plans import analysis, customers, from_tables
from tests.helpers import data_dir

SALES = "customer_id long, product_id long, quantity long, dt_ordered timestamp_ntz"


def _sale(customer, month, day, product=1, quantity=1, hour=12):
    return customer, product, quantity, dt.datetime(2026, month, day, hour)


def test_active_customers_count_once_per_period(spark):
    sales = [_sale(1, 1, 1), _sale(1, 1, 1), _sale(1, 1, 3), _sale(2, 1, 8), _sale(1, 1, 10), _sale(2, 2, 6), _sale(3, 2, 9), _sale(100_000, 1, 2),
             _sale(4, 1, 9, quantity=-1), (5, 1, 1, None), _sale(None, 1, 4)]
    got = {r.day.isoformat()[5:]: tuple(r)[1:] for r in customers.active_customers(spark.createDataFrame(sales, SALES)).collect()}
    assert got == {"01-01": (1, 1, 1), "01-03": (1, 1, 1), "01-08": (1, 2, 2), "01-10": (1, 2, 2), "02-06": (1, 1, 2), "02-09": (1, 2, 2)}


def test_cohorts_walk_ins_and_baskets(spark):
    sales = spark.createDataFrame([_sale(1, 1, 1, 7), _sale(1, 1, 1, 8), _sale(1, 3, 1, 7), _sale(2, 1, 5, 7), _sale(2, 1, 5, 8), _sale(3, 3, 5, 7),
                                   _sale(100_000, 1, 5, 7), _sale(100_000, 1, 5, 8)], SALES)
    cohorts = {(r.cohort_month.month, r.order_month.month): (r.cohort_customers, r.active_customers, r.retention) for r in customers.customer_cohorts(sales).collect()}
    assert cohorts == {(1, 1): (2, 2, 1.0), (1, 3): (2, 1, 0.5), (3, 3): (1, 1, 1.0)}
    assert {(r.order_month.month, r.sales, r.walk_in_sales) for r in customers.walk_in_share(sales).collect()} == {(1, 6, 2), (3, 2, 0)}
    pair, = customers.bought_together(sales).collect()
    # Four baskets: 7 in all of them, 8 in two, both together in two.
    assert tuple(pair) == (7, 8, 2, 2 * 4 / (4 * 2))


def test_sales_around_a_price_change(spark):
    at = lambda month, day, hour=0: dt.datetime(2026, month, day, hour)
    history = spark.createDataFrame([
        (1, 10, at(1, 1), None), (1, 12, at(4, 1), at(3, 20, 12)), (1, 12, at(4, 20), None), (1, None, at(5, 1), None), (1, 9, at(5, 10), None),
        (1, 8, at(12, 1), None), (2, 5, at(1, 1), None), (2, 6, at(4, 1), None)], "product_id long, price long, valid_from timestamp_ntz, last_updated timestamp_ntz")
    history = history.withColumn("price", F.col("price").cast("decimal(10,2)"))
    sales = spark.createDataFrame([_sale(1, 3, 20, quantity=6), _sale(1, 3, 20, quantity=4, hour=11), _sale(1, 2, 20, quantity=1), _sale(1, 2, 20, quantity=50, hour=11),
                                   _sale(1, 4, 17, quantity=70), _sale(1, 4, 17, quantity=-1, hour=11)], SALES)
    got = {r.product_id: tuple(r)[2:] for r in analysis.price_change_effect(history, sales, at(1, 1), at(12, 5)).collect()}
    assert {k: (v[0], int(v[1]), int(v[2]), *v[3:]) for k, v in got.items()} == {1: (at(3, 20, 12), 10, 12, 5, 5, 0.0), 2: (at(4, 1), 5, 6, 0, 0, None)}


def test_price_changes_of_the_tables(spark):
    rows = from_tables.price_change_effect(spark, data_dir("sf0.01")).collect()
    assert rows and len({(r.product_id, r.valid_from) for r in rows}) == len(rows)
