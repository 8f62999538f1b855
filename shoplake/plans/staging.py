"""Staging models over the typed raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from shoplake.functions.keys import surrogate_key
from shoplake.functions.money import money_or_zero
from shoplake.functions.time import ts_literal
from shoplake.operators.dedup import asc_nulls_first, keep_first

DEFAULT_AS_OF = "2026-07-15 00:00:00"

# Order that picks the surviving raw product row among rows sharing
# (id, updated_at): ascending, NULL first, text by code point.
PRODUCT_TIE_ORDER = ("title", "price", "description", "category", "image", "rating")

STG_PRODUCTS_COLUMNS = ("product_id", "product_name", "product_description", "price",
                        "category", "last_updated", "dbt_updated_at")
STG_SALES_COLUMNS = ("order_id", "product_id", "customer_id", "quantity", "unit_price",
                     "total_amt", "dt_ordered", "last_updated", "dbt_updated_at")


def product_versions(raw_products: DataFrame) -> DataFrame:
    """One raw row per distinct (id, updated_at), NULL counting as a value."""
    return keep_first(raw_products, ["id", "updated_at"], asc_nulls_first(*PRODUCT_TIE_ORDER))


def stage_product_rows(raw_products: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Rename and stamp raw product rows (no deduplication); ``carry`` columns ride along."""
    return raw_products.select(
        F.col("id").alias("product_id"),
        F.upper("title").alias("product_name"),
        F.col("description").alias("product_description"),
        "price",
        "category",
        F.col("updated_at").alias("last_updated"),
        ts_literal(as_of).alias("dbt_updated_at"),
        *carry,
    )


def stg_products(raw_products: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Staged products: one row per product and update time, upper-cased name, build time."""
    return stage_product_rows(product_versions(raw_products), as_of)


def stg_sales(raw_sales: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF,
              carry: tuple[str, ...] = ()) -> DataFrame:
    """Staged sales: hashed order id, renamed columns, zero-filled amounts; every row kept.

    ``carry`` columns ride along.
    """
    return raw_sales.select(
        surrogate_key("sales_id", "product_id").alias("order_id"),
        "product_id",
        F.col("cust_id").alias("customer_id"),
        F.col("qty").alias("quantity"),
        money_or_zero("unit_price").alias("unit_price"),
        money_or_zero("total_amt").alias("total_amt"),
        F.col("sale_date").cast("timestamp_ntz").alias("dt_ordered"),
        F.col("updated_at").alias("last_updated"),
        ts_literal(as_of).alias("dbt_updated_at"),
        *carry,
    )
