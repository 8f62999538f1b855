"""Repeatable generated sales priced from the product catalogue CSV.

Each draw is a hash of (seed, field, sale number), so the rows do not depend on
how the work is split. Products are numbered (never the sales) and a sale
picks a product by its number through an equi-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake import schemas
from shoplake.functions.draws import uniform_int
from shoplake.functions.time import shift_timestamp, ts_literal
from shoplake.operators.dedup import keep_first
from shoplake.operators.joins import join_small
from shoplake.operators.ordinal import global_ordinal

# Generator ranges, both ends included.
FIRST_SALES_ID = 1001
QTY_RANGE = (1, 5)
CUSTOMER_RANGE = (101000, 109999)
DAYS_RANGE = (0, 180)
HOURS_RANGE = (0, 23)


def price_lookup(records: DataFrame) -> DataFrame:
    """Price per non-NULL id from parsed catalogue records; the last record of an id wins.

    Records are ordered by file_name, then position in the file.
    """
    last = keep_first(records.where(F.col("id").isNotNull()), ["id"],
                      [F.col("file_name").desc(), F.col("record_line").desc()])
    return last.select(F.col("id").alias("product_id"), "price")


def generate_sales(spark: SparkSession, prices: DataFrame, n: int = 10_000, seed: int = 7,
                   as_of: str | dt.datetime = "2026-07-15 00:00:00") -> DataFrame:
    """n sales drawn uniformly from the products with a price.

    sales_id = 1000 + i; qty 1–5; cust_id 101000–109999; sale_date = as_of − d1 days
    + d2 days + h hours with d1, d2 in 0–180 and h in 0–23.
    """
    products = global_ordinal(prices.where(F.col("price").isNotNull()), "product_id", "_pick")
    count = products.count()
    if count == 0:
        raise ValueError("no priced products to draw from")
    sales = spark.range(1, n + 1).select(F.col("id").alias("i"))
    sales = sales.select(
        "i",
        uniform_int(seed, "product", "i", 1, count).alias("_pick"),
        uniform_int(seed, "qty", "i", *QTY_RANGE).alias("qty"),
        uniform_int(seed, "customer", "i", *CUSTOMER_RANGE).alias("cust_id"),
        uniform_int(seed, "minus_days", "i", *DAYS_RANGE).alias("_d1"),
        uniform_int(seed, "plus_days", "i", *DAYS_RANGE).alias("_d2"),
        uniform_int(seed, "hours", "i", *HOURS_RANGE).alias("_h"),
    )
    joined = join_small(sales, products.select("_pick", "product_id", "price"), "_pick", "inner")
    return joined.select(
        (F.col("i") + FIRST_SALES_ID - 1).cast("bigint").alias("sales_id"),
        "product_id",
        "qty",
        F.col("price").alias("unit_price"),
        F.round(F.col("qty") * F.col("price"), 2).cast(schemas.MONEY).alias("total_amt"),
        shift_timestamp(ts_literal(as_of), F.col("_d1"), F.col("_d2"), F.col("_h")).alias("sale_date"),
        "cust_id",
    )
