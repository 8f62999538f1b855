"""Reports built on the marts: growth, slices by category and tier, recorded amounts,
duplicate landings and category checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplake.functions.money import line_revenue
from shoplake.functions.time import month_bucket, ts_literal
from shoplake.operators.joins import SmallSide, join_small, small_side
from shoplake.plans.marts import catalogue_revenue, revenue_over_versions


def growth_percent(current: Column, previous: Column) -> Column:
    """100 × (current − previous) / previous, rounded half away from zero to 2 places.

    NULL when either side is NULL or previous is zero. Operands are narrowed so the
    exact quotient keeps 14 decimals before the final rounding.
    """
    num = ((current - previous) * 100).cast("decimal(24,2)")
    ratio = F.try_divide(num, previous.cast("decimal(20,2)"))
    return F.round(ratio, 2).cast("decimal(38,2)")


def with_mom_growth(monthly: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add mom_growth_percentage against the calendar month just before, within each group.

    The row before counts only if it is the month just before, so a missing month gives
    NULL growth rather than growth against an older month. ``monthly`` holds one row per
    month and group and is computed once.
    """
    ordered = Window.partitionBy(*group_cols).orderBy("order_month")
    before = F.when(F.lag("order_month").over(ordered) == F.add_months("order_month", -1), F.lag("total_revenue").over(ordered))
    growth = growth_percent(F.col("total_revenue"), before)
    return monthly.select(*monthly.columns, growth.cast("decimal(38,2)").alias("mom_growth_percentage"))


def monthly_category_revenue(stg_sales: DataFrame, stg_products) -> DataFrame:
    """Catalogue-price revenue per (calendar month, category), unmatched sales in NULL category."""
    return catalogue_revenue(stg_sales, stg_products, {"order_month": month_bucket("dt_ordered")}, ("category",))


def sales_by_price_level(stg_sales: DataFrame, dim_products) -> DataFrame:
    """Joined sale rows and catalogue-price sales per price tier (NULL tier: unmatched)."""
    return catalogue_revenue(stg_sales, dim_products, {}, ("price_level",), total_name="total_sales",
                             rows_name="sale_rows").select("price_level", "sale_rows", "total_sales")


def revenue_vs_recorded(stg_sales: DataFrame, products: SmallSide) -> DataFrame:
    """Per month: catalogue revenue, recorded total_amt and their difference, from one pass over the sales."""
    sold = stg_sales.groupBy("product_id", month_bucket("dt_ordered").alias("order_month")).agg(
        F.sum(F.col("quantity").cast("decimal(20,0)")).alias("quantity"), F.sum("total_amt").alias("amount"))
    totals = revenue_over_versions(sold, products).groupBy("order_month").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("catalogue_revenue"), F.sum("amount").cast("decimal(38,2)").alias("recorded_amount"))
    diff = F.coalesce("recorded_amount", F.lit(0)) - F.coalesce("catalogue_revenue", F.lit(0))
    return totals.withColumn("difference", diff.cast("decimal(38,2)"))


def price_change_effect(history: DataFrame, sales: DataFrame, first: dt.datetime, last: dt.datetime, days: int = 28) -> DataFrame:
    """Quantity sold in the ``days`` before and after each price change of a product, and the change between them.

    ``history`` has the product versions, ``sales`` deduplicated staged sales, landed from ``first`` to
    ``last``; changes whose periods reach beyond that time are left out.
    """
    versions = Window.partitionBy("product_id").orderBy("valid_from")
    period = F.expr(f"interval {days} days")
    changes = small_side(
        history.withColumn("old_price", F.lag("price").over(versions)).where("old_price != price")
        .select("product_id", "valid_from", F.coalesce("last_updated", "valid_from").alias("changed_at"), "old_price", F.col("price").alias("new_price"))
        .where((F.col("changed_at") - period >= ts_literal(first)) & (F.col("changed_at") + period <= ts_literal(last))))
    near = changes.df.select(F.col("product_id").alias("_product"), "valid_from", "changed_at")
    sold = sales.join(F.broadcast(near) if changes.fits else near, (F.col("product_id") == F.col("_product"))
                      & (F.col("dt_ordered") >= F.col("changed_at") - period) & (F.col("dt_ordered") < F.col("changed_at") + period))
    quantity = lambda when: F.sum(F.when(when, F.col("quantity").cast("decimal(20,0)")))
    after = F.col("dt_ordered") >= F.col("changed_at")
    counted = sold.groupBy("product_id", "valid_from").agg(quantity(~after).alias("before"), quantity(after).alias("after"))
    whole = lambda column: F.coalesce(F.col(column), F.lit(0)).cast("long")
    found = changes.df.join(counted, ["product_id", "valid_from"], "left").withColumns({"quantity_before": whole("before"), "quantity_after": whole("after")})
    change = (F.col("quantity_after") - F.col("quantity_before")) / F.col("quantity_before")
    return found.drop("before", "after").withColumn("quantity_change", F.when(F.col("quantity_before") > 0, change))


# Rows that one task groups at a time when it looks for sales landed more than once.
ROWS_PER_TASK = 500_000


def duplicate_landings(landed_ids: DataFrame) -> DataFrame:
    """Sales ids found in two or more landed files, with file/row counts and extract span.

    ``landed_ids`` has sales_id, file_path, extracted_at. Nearly every id lands once, so combining
    rows before a shuffle would only fill the tasks' memory. The rows are instead dealt into as many
    parts as their number asks for: first by id and file, so that an id of many files is spread,
    then by id with one row per file.
    """
    parts = landed_ids.count() // ROWS_PER_TASK + 1
    per_file = (
        landed_ids.where(F.col("sales_id").isNotNull())
        .repartition(parts, "sales_id", "file_path")
        .groupBy("sales_id", "file_path")
        .agg(F.count(F.lit(1)).alias("n"), F.min("extracted_at").alias("lo"), F.max("extracted_at").alias("hi"))
    )
    return (
        per_file.repartition(parts, "sales_id").groupBy("sales_id")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("landed_rows"),
             F.min("lo").alias("first_extracted_at"), F.max("hi").alias("last_extracted_at"))
        .where(F.col("files") >= 2)
        .select("sales_id", F.col("files").cast("bigint"), F.col("landed_rows").cast("bigint"),
                "first_extracted_at", "last_extracted_at")
    )


def unknown_categories(stg_products: DataFrame, category_list: DataFrame) -> DataFrame:
    """Non-NULL staged categories missing from the reference list (exact match), with row counts."""
    known = category_list.select("category").where(F.col("category").isNotNull()).distinct()
    counts = stg_products.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("product_rows"))
    return join_small(counts, known, "category", "left_anti")


# A sale is late when it lands more than this many seconds after it was made.
LATE_AFTER_SECONDS = 30 * 24 * 3600


def late_landings(traced_sales: DataFrame) -> DataFrame:
    """Per accepted sales file: rows, rows landed over 30 days after their sale, and the longest delay.

    ``traced_sales`` holds accepted raw sales with file_path and extracted_at.
    Delays are whole days (truncated toward zero); rows without a sale date are
    not late. Aggregated map-side, so a large file is still counted in parallel.
    """
    delay = F.timestamp_diff("SECOND", F.col("sale_date"), F.col("extracted_at"))
    return traced_sales.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > LATE_AFTER_SECONDS).alias("late_rows"),
        F.max(F.expr("timestampdiff(SECOND, sale_date, extracted_at) div 86400")).alias("max_delay_days"),
    )


def customer_revenue(stg_sales: DataFrame, stg_products) -> DataFrame:
    """Joined sale rows and catalogue-price revenue per customer id (NULL is one group).

    Sales are joined to every product version as in the revenue fact. A customer
    holding a large share of sales is summed map-side like any other.
    """
    return catalogue_revenue(stg_sales, stg_products, {"customer_id": F.col("customer_id")},
                             rows_name="sale_rows").select("customer_id", "sale_rows", "total_revenue")


def product_price_changes(history: DataFrame) -> DataFrame:
    """Every price change in a type-2 product history.

    One row per version whose price differs (NULL counts as a value) from the
    product's previous version: the new version's valid_from, old and new price
    and the change in percent (NULL when either price is NULL or the old one is zero).
    Each product holds one row per version, so the window partitions stay small.
    """
    w = Window.partitionBy("product_id").orderBy("valid_from")
    with_prev = history.select(
        "product_id", "valid_from", F.col("price").alias("new_price"),
        F.lag("price").over(w).alias("old_price"),
        F.lag("valid_from").over(w).alias("_prev_from"),
    )
    changed = with_prev.where(F.col("_prev_from").isNotNull() & ~F.col("new_price").eqNullSafe(F.col("old_price")))
    return changed.select("product_id", "valid_from", "old_price", "new_price",
                          growth_percent(F.col("new_price"), F.col("old_price")).alias("change_percentage"))


def channel_sales(export_rows: DataFrame) -> DataFrame:
    """Sales per calendar month and channel from the older text export.

    ``export_rows`` are accepted raw sales rows carrying the export's channel.
    The channel is compared trimmed and lower-cased, so 'WEB ' and 'web' are one
    channel; NULL is its own group. amount is the sum of qty × unit_price.
    """
    return export_rows.groupBy(
        month_bucket("sale_date").alias("order_month"),
        F.lower(F.trim(F.col("channel"))).alias("channel"),
    ).agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.sum("qty").cast("bigint").alias("quantity"),
        F.sum(line_revenue("qty", "unit_price")).cast("decimal(38,2)").alias("amount"),
    )
