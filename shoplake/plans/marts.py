"""Mart models: product dimension, sales fact, revenue lines and their rollups.

Sales are joined to product versions on product_id. The product side is a
dimension pruned to the columns a model needs and broadcast after its size is
checked, so the fact side (with hot products) is never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoplake.functions.money import line_revenue, price_level
from shoplake.functions.time import month_bucket
from shoplake.operators.dedup import asc_nulls_first, keep_first
from shoplake.operators.joins import SmallSide, join_small, small_side


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Product versions with a price tier, without the audit column."""
    return stg_products.select(
        "product_id", "product_name", "product_description", "price", "category",
        price_level("price").alias("price_level"), "last_updated",
    )


def fct_sales(stg_sales: DataFrame) -> DataFrame:
    """Staged sale rows without the audit column, duplicates kept."""
    return stg_sales.drop("dbt_updated_at")


def sales_with_products(sales: DataFrame, products: DataFrame | SmallSide,
                        product_cols: tuple[str, ...]) -> DataFrame:
    """Each sale once per product version with the same non-NULL product_id, unmatched sales once.

    ``products`` is a dimension: a ``SmallSide`` whose size was checked when it was
    written, or a DataFrame (materialized by the caller, or cheap to recompute) that
    is counted before the broadcast decision. Only the needed columns are broadcast.
    """
    side = products if isinstance(products, SmallSide) else small_side(products, write=False)
    dim = side.df.where(F.col("product_id").isNotNull()).select("product_id", *product_cols)
    return join_small(sales, SmallSide(dim, side.fits), "product_id", "left")


def catalogue_revenue(sales: DataFrame, products: DataFrame | SmallSide, sale_groups: dict[str, Column],
                      product_groups: tuple[str, ...] = (), total_name: str = "total_revenue",
                      rows_name: str | None = None) -> DataFrame:
    """Catalogue-price revenue (quantity × price, summed) per sale and product groups.

    Equal to joining every sale to every version of its product and summing, but
    sales are first summed per (product_id, sale groups) map-side, so the join and
    the multiplication by product versions see one row per group rather than one
    per sale. Unmatched sales keep their groups with NULL product columns. With
    ``rows_name`` the number of joined sale rows is counted as well.
    """
    pre = sales.groupBy(F.col("product_id"), *[c.alias(n) for n, c in sale_groups.items()]).agg(
        F.sum(F.col("quantity").cast("decimal(20,0)")).alias("_qty"), F.count(F.lit(1)).alias("_rows"))
    joined = sales_with_products(pre, products, ("price", *product_groups))
    aggs = [F.sum(line_revenue("_qty", "price")).cast("decimal(38,2)").alias(total_name)]
    if rows_name:
        aggs.append(F.sum("_rows").cast("bigint").alias(rows_name))
    return joined.groupBy(*sale_groups, *product_groups).agg(*aggs)


def revenue_over_versions(sales: DataFrame, products: SmallSide) -> DataFrame:
    """``sales`` with the ``revenue`` of each row summed over all versions of its product.

    Prices are summed per product first, so no row is repeated per version.
    """
    prices = products.df.groupBy("product_id").agg(F.sum("price").alias("price"))
    return (sales_with_products(sales, SmallSide(prices, products.fits), ("price",))
            .withColumn("revenue", line_revenue("quantity", "price")).drop("price"))


def revenue_by_product(stg_sales: DataFrame, products: SmallSide) -> DataFrame:
    """Catalogue-price ``revenue`` per product id, from quantities summed before the join."""
    sold = stg_sales.groupBy("product_id").agg(F.sum(F.col("quantity").cast("decimal(20,0)")).alias("quantity"))
    return revenue_over_versions(sold, products)


def fct_revenue(stg_sales: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Revenue per sale line at catalogue price, one row per matching product version."""
    joined = sales_with_products(stg_sales.select("order_id", "product_id", "dt_ordered", "quantity"),
                                 stg_products, ("price",))
    return joined.select(
        "order_id", "product_id", F.col("dt_ordered").alias("date"), "quantity", "price",
        line_revenue("quantity", "price").alias("revenue"),
    )


def revenue_by_month(lines: DataFrame, time_col: str, revenue_col: str = "revenue") -> DataFrame:
    """Sum of revenue per calendar month (NULL dates form one NULL month), ascending, NULL last."""
    return (
        lines.groupBy(month_bucket(time_col).alias("order_month"))
        .agg(F.sum(revenue_col).cast("decimal(38,2)").alias("total_revenue"))
        .orderBy(F.col("order_month").asc_nulls_last())
    )


def monthly_revenue(fct_revenue_df: DataFrame) -> DataFrame:
    """Total catalogue-price revenue per calendar month of the sale date."""
    return revenue_by_month(fct_revenue_df, "date")


def monthly_revenue_from_sales(stg_sales: DataFrame, stg_products: DataFrame | SmallSide) -> DataFrame:
    """Monthly revenue straight from staged sales: the same as grouping fct_revenue by month,
    with sales summed per product and month before the join."""
    return (catalogue_revenue(stg_sales, stg_products, {"order_month": month_bucket("dt_ordered")})
            .orderBy(F.col("order_month").asc_nulls_last()))


def sales_by_category(stg_sales: DataFrame, stg_products: DataFrame | SmallSide) -> DataFrame:
    """Catalogue-price sales per category as is; unmatched sales fall in the NULL category."""
    return catalogue_revenue(stg_sales, stg_products, {}, ("category",), total_name="total_sales")


def latest_products(stg_products: DataFrame) -> DataFrame:
    """One row per product_id (NULL is a group): the newest version, NULL time oldest."""
    return keep_first(stg_products, ["product_id"], [F.col("last_updated").desc_nulls_last()])


# Order that breaks ties between staged sale rows with the same order id and
# last update time: ascending, NULL first.
SALE_TIE_ORDER = ("quantity", "unit_price", "total_amt", "dt_ordered", "customer_id")


def newest_sale_first() -> list[Column]:
    """Order of the rows of one sale: newest first (NULL time oldest), ties by SALE_TIE_ORDER."""
    return [F.col("last_updated").desc_nulls_last(), *asc_nulls_first(*SALE_TIE_ORDER)]


def dedup_sales(stg_sales: DataFrame) -> DataFrame:
    """Newest staged row per order_id (NULL time oldest), ties by SALE_TIE_ORDER."""
    return keep_first(stg_sales, ["order_id"], newest_sale_first())


def monthly_revenue_at_latest(sales: DataFrame, latest: DataFrame | SmallSide) -> DataFrame:
    """Monthly revenue with each sale priced once, at its product's newest version."""
    return (catalogue_revenue(sales, latest, {"order_month": month_bucket("dt_ordered")})
            .orderBy(F.col("order_month").asc_nulls_last()))
