"""What the scheduled run would have reported at the end of each past month.

A run sees the files extracted before it. Replaying every run would read the early files again
and again. Instead every row is counted once, at the first run that sees it; whatever replaces
it later is counted with a minus where that happens; and a run's figures are the sums of all
counts up to it. Only the list of runs, one per month, reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from shoplake.functions.time import month_bucket, seconds_between
from shoplake.operators.dedup import asc_nulls_first, first_over_time
from shoplake.operators.joins import join_small
from shoplake.operators.quality import RANGE_MAX, RANGE_MIN, freshness_status
from shoplake.plans.staging import PRODUCT_TIE_ORDER
from shoplake.sources.raw_load import RawLoad

# The fifteen data tests of a build, and the count that decides each. Hashed order ids and
# zero-filled amounts are never NULL.
TESTS = {
    "not_null stg_products.product_id": "unnumbered_products",
    "not_null stg_sales.order_id": None,
    "not_null dim_products.product_id": "unnumbered_products",
    "not_null dim_products.product_name": "unnamed_products",
    "not_null dim_products.price": "unpriced_products",
    "not_null fct_sales.order_id": None,
    "not_null fct_sales.product_id": "sales_without_product",
    "not_null fct_sales.customer_id": "sales_without_customer",
    "not_null fct_sales.quantity": "sales_without_quantity",
    "not_null fct_sales.unit_price": None,
    "not_null fct_sales.total_amt": None,
    "accepted_range fct_sales.quantity": "quantities_out_of_range",
    "accepted_range fct_sales.unit_price": "prices_out_of_range",
    "accepted_range fct_sales.total_amt": "amounts_out_of_range",
    "assert_negative_revenue fct_revenue.revenue": "negative_revenues",
}

_RUN = month_bucket  # files of a month are first seen by the run at its end


def _file_counts(load: RawLoad, rows_name: str) -> DataFrame:
    loaded = F.col("status") == "loaded"
    return load.files.groupBy(_RUN("extracted_at").alias("run")).agg(
        F.count_if(loaded).alias("files_loaded"), F.count_if(~loaded).alias("files_rejected"),
        F.sum(F.when(loaded, F.col("rows")).otherwise(0)).alias(rows_name))


def _sale_counts(sales: DataFrame) -> DataFrame:
    outside = lambda column: F.count_if(~F.col(column).between(RANGE_MIN, RANGE_MAX))
    return sales.groupBy(_RUN("extracted_at").alias("run")).agg(
        F.count_if(F.isnull("product_id")).alias("sales_without_product"), F.count_if(F.isnull("cust_id")).alias("sales_without_customer"),
        F.count_if(F.isnull("qty")).alias("sales_without_quantity"), outside("qty").alias("quantities_out_of_range"),
        outside("unit_price").alias("prices_out_of_range"), outside("total_amt").alias("amounts_out_of_range"),
        F.max("updated_at").alias("newest_sale"))


def _version_changes(products: DataFrame) -> DataFrame:
    """Each staged product version where it appears (sign 1) and where another row takes its place (-1)."""
    versions = first_over_time(products.withColumn("run", _RUN("extracted_at")), ["id", "updated_at"],
                               asc_nulls_first(*PRODUCT_TIE_ORDER), "run", "until")
    edge = lambda run, sign: F.struct(F.col(run).alias("run"), F.lit(sign).alias("sign"))
    return versions.select("id", "title", "price", F.inline(F.array(edge("run", 1), edge("until", -1)))).where("run is not null")


def _signed(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("sign")).otherwise(0))


def _negative_revenues(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Pairs of a sale and a version of its product whose revenue is negative, counted per product and run."""
    sold = sales.groupBy(F.col("product_id").alias("id"), _RUN("extracted_at").alias("sold_run")).agg(
        F.count_if(F.col("qty") > 0).alias("sales"), F.count_if(F.col("qty") < 0).alias("returns"))
    priced = changes.groupBy("id", "run").agg(_signed(F.col("price") > 0).alias("above"), _signed(F.col("price") < 0).alias("below"))
    return join_small(sold, priced.where("above != 0 or below != 0"), "id").groupBy(F.greatest("run", "sold_run").alias("run")).agg(
        F.sum(F.col("returns") * F.col("above") + F.col("sales") * F.col("below")).alias("negative_revenues"))


def backfill_runs(products: RawLoad, sales: RawLoad) -> DataFrame:
    """One row per month with landed files, for the run at 00:00 on the first day of the next month.

    Holds run_time, files_loaded, files_rejected, product_rows, sale_rows, status (error if a source
    was past its freshness limit, else fail or pass by the data tests), failed_tests, failures and
    failures_by_test; the last three are NULL after an error, as nothing would have been built.
    """
    changes = _version_changes(products.traced_rows)
    parts = [
        _file_counts(products, "product_rows"), _file_counts(sales, "sale_rows"), _sale_counts(sales.traced_rows),
        products.traced_rows.groupBy(_RUN("extracted_at").alias("run")).agg(F.max("updated_at").alias("newest_product")),
        changes.groupBy("run").agg(_signed(F.isnull("id")).alias("unnumbered_products"), _signed(F.isnull("title")).alias("unnamed_products"),
                                   _signed(F.isnull("price")).alias("unpriced_products")),
        _negative_revenues(sales.traced_rows, changes),
    ]
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    months = products.files.select("extracted_at").union(sales.files.select("extracted_at")).select(_RUN("extracted_at").alias("m")).distinct().collect()
    runs = F.array(*[F.lit(row["m"]) for row in months]).cast("array<date>")
    newest = ("newest_product", "newest_sale")
    seen = (counts.withColumn("at", F.explode(runs)).where("run <= at").groupBy("at")
            .agg(*[(F.max(c) if c in newest else F.coalesce(F.sum(c), F.lit(0)).cast("long")).alias(c) for c in counts.columns if c != "run"]))
    run_time = F.add_months("at", 1).cast("timestamp_ntz")
    stale = reduce(Column.__or__, [freshness_status(seconds_between(c, run_time)) == "error" for c in newest])
    by_test = F.create_map(*[x for test, count in TESTS.items() for x in (F.lit(test), F.col(count) if count else F.lit(0).cast("long"))])
    failed = F.size(F.filter(F.map_values(by_test), lambda n: n > 0)).cast("long")
    total = F.aggregate(F.map_values(by_test), F.lit(0).cast("long"), lambda a, b: a + b)
    return seen.select(run_time.alias("run_time"), "files_loaded", "files_rejected", "product_rows", "sale_rows",
                       F.when(stale, "error").when(failed > 0, "fail").otherwise("pass").alias("status"),
                       F.when(~stale, failed).alias("failed_tests"), F.when(~stale, total).alias("failures"),
                       F.when(~stale, by_test).alias("failures_by_test"))


def failed_tests(runs: DataFrame) -> DataFrame:
    """The failed data tests of each run with their failures."""
    return runs.select("run_time", F.explode("failures_by_test").alias("test", "failures")).where("failures > 0")
