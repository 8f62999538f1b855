"""Exact values on a small hand-built catalogue and sales set with odd rows."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplake import schemas
from shoplake.functions.keys import surrogate_key
from shoplake.functions.text import parse_bigint_text, parse_money_text, parse_timestamp_text
from shoplake.operators.metrics import metric
from shoplake.plans import analysis, marts, staging

D = Decimal


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def raw(spark):
    products = [
        (1, "pen ", D("19.99"), None, "office", None, None, ts("2024-01-01 00:00:00"), None),
        (1, "pen ", D("19.99"), None, "office", None, None, ts("2024-01-01 00:00:00"), None),
        (2, "lamp", D("20.00"), None, "home", None, None, ts("2024-01-01 00:00:00"), None),
        (2, "lamp", D("25.00"), None, "home", None, None, ts("2024-02-01 00:00:00"), None),
        (3, "desk", D("100.00"), None, "home", None, None, ts("2024-01-01 00:00:00"), None),
        (4, "gift", None, None, "misc", None, None, ts("2024-01-01 00:00:00"), None),
        (5, "rug", D("99.99"), None, "home", None, None, None, None),
    ]
    sales = [
        (1001, 1, 101000, 2, D("18.00"), D("36.00"), ts("2024-01-31 23:59:59"), None, None),
        (1001, 1, 101000, 2, D("18.00"), D("36.00"), ts("2024-01-31 23:59:59"), None, None),
        (1002, 2, 101001, 1, D("20.00"), D("20.00"), ts("2024-02-01 00:00:00"), None, None),
        (1003, 3, None, -1, None, None, ts("2024-02-29 12:00:00"), None, None),
        (1004, 99, 101002, 3, D("1.00"), D("3.00"), ts("2024-04-01 08:00:00"), None, None),
        (1005, 3, 101003, 1, D("100.00"), D("100.00"), ts("2024-04-02 08:00:00"), None, None),
        (1006, 4, 101004, 1, D("5.00"), D("5.00"), ts("2024-05-10 08:00:00"), None, None),
    ]
    p = spark.createDataFrame(products, schemas.RAW_PRODUCTS)
    s = spark.createDataFrame(sales, schemas.RAW_SALES)
    stg_p = staging.stg_products(p, "2024-06-01 00:00:00")
    stg_s = staging.stg_sales(s, "2024-06-01 00:00:00")
    return stg_p, stg_s


def test_staging(raw):
    stg_p, stg_s = raw
    rows = stg_p.collect()
    assert len(rows) == 6
    assert sorted(r.product_name for r in rows if r.product_id == 1) == ["PEN "]
    assert sum(1 for r in rows if r.product_id == 2) == 2
    sales = stg_s.collect()
    assert len(sales) == 7
    s1003 = [r for r in sales if r.quantity == -1][0]
    assert (s1003.unit_price, s1003.total_amt) == (D("0.00"), D("0.00"))
    assert "827f60638f0b694fe9c2a8f49b142cbb" in {r.order_id for r in sales}


def test_price_levels(raw):
    levels = sorted(r.price_level for r in marts.dim_products(raw[0]).collect())
    assert levels == ["High", "High", "Low", "Medium", "Medium", "Medium"]


def test_revenue_and_rollups(raw):
    stg_p, stg_s = raw
    fct = marts.fct_revenue(stg_s, stg_p)
    rows = fct.collect()
    assert len(rows) == 8
    monthly = {r.order_month: r.total_revenue for r in marts.monthly_revenue(fct).collect()}
    assert monthly == {dt.date(2024, 1, 1): D("79.96"), dt.date(2024, 2, 1): D("-55.00"),
                       dt.date(2024, 4, 1): D("100.00"), dt.date(2024, 5, 1): None}
    growth = {r.order_month: r.mom_growth_percentage
              for r in analysis.with_mom_growth(marts.monthly_revenue(fct)).collect()}
    assert growth[dt.date(2024, 2, 1)] == D("-168.78")
    assert growth[dt.date(2024, 1, 1)] is None and growth[dt.date(2024, 4, 1)] is None
    assert growth[dt.date(2024, 5, 1)] is None
    cats = {r.category: r.total_sales for r in marts.sales_by_category(stg_s, stg_p).collect()}
    assert cats == {"office": D("79.96"), "home": D("45.00"), "misc": None, None: None}
    assert metric(fct, "revenue", "t").collect()[0].t == D("124.96")


def test_dedup(raw):
    assert marts.dedup_sales(raw[1]).count() == 6
    again = marts.dedup_sales(marts.dedup_sales(raw[1]))
    assert again.count() == 6


def test_text_rules(spark):
    # Made-up export values, including invalid ones.
    values = [(" 12",), ("4.0",), ("-3",), ("N/A",), ("",), (None,), ("P-17",), ("99999999999999999999",)]
    df = spark.createDataFrame(values, "v string")
    v, ok = parse_bigint_text("v")
    got = [(r.x, r.ok) for r in df.select(v.alias("x"), ok.alias("ok")).collect()]
    assert got == [(12, True), (4, True), (-3, True), (None, False), (None, False), (None, True),
                   (None, False), (None, False)]
    money = spark.createDataFrame([("19.99",), ("19,99",), ("$12.50",), ("1.234",), ("7",)], "v string")
    m, mok = parse_money_text("v")
    assert [r.ok for r in money.select(mok.alias("ok")).collect()] == [True, False, False, False, True]
    times = spark.createDataFrame([("2025-01-02 03:04:05",), ("2025-02-30 10:00:00",), ("2025/01/02",)],
                                  "v string")
    t, tok = parse_timestamp_text("v")
    assert [r.ok for r in times.select(tok.alias("ok")).collect()] == [True, False, False]


def test_surrogate_key_null_parts(spark):
    df = spark.createDataFrame([(None, 1)], "a long, b long")
    key = df.select(surrogate_key("a", "b").alias("k")).collect()[0].k
    import hashlib
    assert key == hashlib.md5(b"_dbt_utils_surrogate_key_null_-1").hexdigest()


def test_money_rounds_half_up(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (99999999.994,), (99999999.995,), (float("nan"),)], "x double")
    from shoplake.functions.money import to_money
    got = [r.m for r in df.select(to_money("x").alias("m")).collect()]
    assert got == [D("1.01"), D("2.68"), D("99999999.99"), None, None]
