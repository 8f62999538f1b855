"""Whole jobs: land extracts, reload the raw tables, build and test the models.

* ``extract_load`` lands the newest source extracts as new dated batches and
  rebuilds both raw tables from every landed batch, returning a load report;
* ``build_marts`` gates on freshness, publishes the staging and mart tables and
  the views, then runs the data tests on what was published;
* ``nightly_run`` chains the two and reports what each published name holds.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake import schemas
from shoplake.functions.time import ts_literal
from shoplake.operators import quality
from shoplake.operators.joins import materialize
from shoplake.plans import marts, publish, staging
from shoplake.sources import landing
from shoplake.sources.raw_load import DEFAULT_AS_OF, FILE, RawLoad, load_raw_products, load_raw_sales

# Most rejected files that are named in a filter; the rows of more are found by a join alone.
MOST_NAMED_FILES = 10_000
TEST_REPORT_SCHEMA = "test_name string, relation string, column_name string, failures bigint, status string"


def _as_datetime(value: str | dt.datetime) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)


def batch_path(table: str, as_of: str | dt.datetime) -> str:
    """raw/<table>/<yyyy-MM-dd>/<table>_<yyyyMMdd>_<HHmmss>.parquet for the run time."""
    t = _as_datetime(as_of)
    return f"raw/{table}/{t:%Y-%m-%d}/{table}_{t:%Y%m%d_%H%M%S}.parquet"


def newest_extract(feed: DataFrame, file_col: str = "source_file", time_col: str = "extracted_at") -> DataFrame:
    """Rows of the newest landed file by extract time: the current state of the source table."""
    newest = feed.agg(F.max_by(file_col, F.struct(time_col, file_col)).alias("f")).collect()[0]["f"]
    return feed.where(F.col(file_col) == F.lit(newest))


def land_batch(df: DataFrame, landing_root: str, table: str, as_of: str | dt.datetime) -> str:
    """Write one new batch under its dated folder; fails rather than touch an existing batch."""
    rel = batch_path(table, as_of)
    df.write.mode("errorifexists").parquet(f"{landing_root.rstrip('/')}/{rel}")
    return rel


def read_batch(spark: SparkSession, landing_root: str, rel: str, as_of: str | dt.datetime) -> DataFrame:
    """A landed batch as feed rows, tagged with its path and extract time."""
    return (spark.read.parquet(f"{landing_root.rstrip('/')}/{rel}")
            .withColumn("source_file", F.lit(rel))
            .withColumn("extracted_at", ts_literal(as_of)))


@dataclass
class ExtractLoad:
    report: DataFrame
    products: RawLoad
    sales: RawLoad


def extract_load(spark: SparkSession, product_feed: DataFrame, sale_feeds: list[DataFrame],
                 listing: DataFrame, landing_root: str, warehouse_root: str,
                 as_of: str | dt.datetime = DEFAULT_AS_OF, publish_tables: bool = True) -> ExtractLoad:
    """Land the newest product and sale extracts, then reload both raw tables from every batch."""
    source_products = newest_extract(product_feed).select(*schemas.PRODUCT_FILE.fieldNames())
    source_sales = newest_extract(sale_feeds[0]).select(*schemas.SALE_FILE.fieldNames())
    new_products = land_batch(source_products, landing_root, "raw_products", as_of)
    new_sales = land_batch(source_sales, landing_root, "raw_sales", as_of)
    product_feeds = [product_feed, read_batch(spark, landing_root, new_products, as_of)]
    all_sale_feeds = [*sale_feeds, read_batch(spark, landing_root, new_sales, as_of)]
    products = load_raw_products(_union(product_feeds), as_of)
    sales = load_raw_sales(all_sale_feeds, as_of)
    new_listing = spark.createDataFrame([(new_products,), (new_sales,)], "file_path string")
    full_listing = listing.select("file_path").unionByName(new_listing)
    scan = landing.stage_scan(full_listing, [*product_feeds, *all_sale_feeds])
    report = landing.load_report(scan, [products, sales]).drop("landed_rows")
    if publish_tables:
        publish.publish_table(spark, products.rows, "raw", "raw_products", warehouse_root)
        publish.publish_table(spark, sales.rows, "raw", "raw_sales", warehouse_root)
    return ExtractLoad(report, products, sales)


def _union(feeds: list[DataFrame]) -> DataFrame:
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def declared_tests(stg_products: DataFrame, stg_sales: DataFrame, dim_products: DataFrame,
                   fct_sales: DataFrame, fct_revenue: DataFrame) -> DataFrame:
    """The fifteen declared data tests: eleven not-NULL, three accepted-range, negative revenue.

    Every relation is scanned once: all of its column tests share one aggregate.
    """
    report = (
        quality.relation_failures(stg_products, "stg_products", not_null=["product_id"])
        .unionByName(quality.relation_failures(stg_sales, "stg_sales", not_null=["order_id"]))
        .unionByName(quality.relation_failures(dim_products, "dim_products",
                                               not_null=["product_id", "product_name", "price"]))
        .unionByName(quality.relation_failures(
            fct_sales, "fct_sales",
            not_null=["order_id", "product_id", "customer_id", "quantity", "unit_price", "total_amt"],
            in_range=["quantity", "unit_price", "total_amt"]))
        .unionByName(quality.relation_failures(fct_revenue, "fct_revenue", negative=["revenue"]))
    )
    return _with_status(report)


def described_tests(stg_sales: DataFrame, dim_products: DataFrame, fct_sales: DataFrame) -> DataFrame:
    """The four described tests: relationships of fct_sales.product_id and three uniqueness tests."""
    rel = quality.orphans(fct_sales, dim_products, "product_id", ["order_id", "product_id"]).agg(
        F.count(F.lit(1)).alias("failures")).select(
        F.lit("relationships").alias("test_name"), F.lit("fct_sales").alias("relation"),
        F.lit("product_id").alias("column_name"), "failures")
    order_dupes = quality.repeated_keys(stg_sales, "order_id").agg(F.count(F.lit(1)).alias("n"))
    uniq_orders = order_dupes.select(
        F.explode(F.array(F.lit("stg_sales"), F.lit("fct_sales"))).alias("relation"), "n").select(
        F.lit("unique").alias("test_name"), "relation", F.lit("order_id").alias("column_name"),
        F.col("n").alias("failures"))
    uniq_products = quality.repeated_keys(dim_products, "product_id").agg(
        F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique").alias("test_name"), F.lit("dim_products").alias("relation"),
        F.lit("product_id").alias("column_name"), "failures")
    return _with_status(rel.unionByName(uniq_orders).unionByName(uniq_products))


def _with_status(report: DataFrame) -> DataFrame:
    return report.select(
        "test_name", "relation", "column_name", F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


class DataTestFailure(RuntimeError):
    """Raised after the build when a data test fails and tests are not report-only."""


def build_marts(spark: SparkSession, raw_products: DataFrame, raw_sales: DataFrame, warehouse_root: str,
                as_of: str | dt.datetime = DEFAULT_AS_OF, bypass_tests: bool = False,
                report_only: bool = True) -> DataFrame:
    """Freshness gate, then publish staging tables, mart tables and views, then run the tests."""
    freshness = quality.source_freshness([("raw_products", raw_products), ("raw_sales", raw_sales)], as_of=as_of)
    quality.require_fresh(freshness)
    stage = publish.schema_name(publish.MODEL_SCHEMAS["stg_products"])
    mart = publish.schema_name(publish.MODEL_SCHEMAS["dim_products"])
    stg_p = publish.publish_table(spark, staging.stg_products(raw_products, as_of), stage, "stg_products",
                                  warehouse_root)
    stg_s = publish.publish_table(spark, staging.stg_sales(raw_sales, as_of), stage, "stg_sales", warehouse_root)
    dim = publish.publish_table(spark, marts.dim_products(spark.table(stg_p)), mart, "dim_products", warehouse_root)
    fct = publish.publish_table(spark, marts.fct_sales(spark.table(stg_s)), mart, "fct_sales", warehouse_root)
    publish.publish_views(spark, warehouse_root, stage, mart)
    if bypass_tests:
        return spark.createDataFrame([], TEST_REPORT_SCHEMA)
    # Written at once, so that the tests run now and not when somebody reads the report.
    report = materialize(declared_tests(spark.table(stg_p), spark.table(stg_s), spark.table(dim), spark.table(fct),
                                        spark.table(f"{mart}.fct_revenue")), "test-report")
    if not report_only:
        failed = report.where(F.col("status") == "fail").limit(1).collect()
        if failed:
            raise DataTestFailure(f"data test failed: {failed[0].asDict()}")
    return report


def report_rows(spark: SparkSession, rows: DataFrame, name: str, warehouse_root: str) -> DataFrame:
    """Replace table reports.``name`` with all ``rows``, and warn with their number if there are any."""
    table = spark.table(publish.publish_table(spark, rows, "reports", name, warehouse_root))
    if found := table.count():
        logging.getLogger("shoplake").warning("%d %s, listed in table reports.%s", found, name.replace("_", " "), name)
    return table


def report_rejected(spark: SparkSession, loads: dict[str, RawLoad], warehouse_root: str) -> None:
    """List the rejected files of each raw table's load in table reports.rejected_files_of_<table>."""
    for table, load in loads.items():
        report_rows(spark, load.files.where("status = 'rejected'"), f"rejected_files_of_{table}", warehouse_root)


def _rejected_rows(load: RawLoad) -> DataFrame:
    """All rows of rejected files. With the files named in a filter, Spark does not open the others."""
    rejected = load.files.where("status = 'rejected'").select(FILE).limit(MOST_NAMED_FILES + 1).collect()
    if len(rejected) > MOST_NAMED_FILES:
        return load.rejected_rows
    return load.rejected_rows.where(F.col(FILE).isin([row[FILE] for row in rejected]))


def quarantine(spark: SparkSession, loads: dict[str, RawLoad], warehouse_root: str) -> DataFrame:
    """Keep all rows of rejected files in table raw.quarantine: table_name, file_path, failing, landed.

    With the raw tables it holds every row that landed. ``landed`` has the values as they came.
    """
    rows = _union([_rejected_rows(load).select(F.lit(table).alias("table_name"), FILE, "failing", "landed") for table, load in loads.items()])
    return spark.table(publish.publish_table(spark, rows, "raw", "quarantine", warehouse_root))


def recover_rejected(spark: SparkSession, loads: dict[str, RawLoad], warehouse_root: str) -> DataFrame:
    """Load the good rows of rejected files as well, and hold back only those with an invalid value.

    Replaces the raw tables by the accepted and the recovered rows, and table raw.repair by the rows
    held back, with their failing columns and values as landed; so a second run changes nothing.
    Returns the rows landed, recovered and held per rejected file.
    """
    counts, held = [], []
    for table, load in loads.items():
        rejected = materialize(load.rejected_rows.withColumn("table_name", F.lit(table)), "rejected-rows")
        good = F.size("failing") == 0
        publish.publish_table(spark, load.rows.unionByName(rejected.where(good).select(*load.rows.columns)), "raw", table, warehouse_root)
        held.append(rejected.where(~good).select("table_name", FILE, "failing", "landed"))
        counts.append(rejected.groupBy("table_name", FILE).agg(
            F.count(F.lit(1)).alias("landed_rows"), F.count_if(good).alias("recovered_rows"), F.count_if(~good).alias("held_rows")))
    publish.publish_table(spark, _union(held), "raw", "repair", warehouse_root)
    return _union(counts)


PUBLISHED = (
    ("raw.raw_products", "table"), ("raw.raw_sales", "table"),
    ("staging.stg_products", "table"), ("staging.stg_sales", "table"),
    ("analytics.dim_products", "table"), ("analytics.fct_sales", "table"),
    ("analytics.fct_revenue", "view"), ("analytics.vw_mom_revenue", "view"),
    ("analytics.vw_sales_by_prod_ctgry", "view"),
)


def published_counts(spark: SparkSession, relations=PUBLISHED) -> DataFrame:
    """Row count of each published relation, read back through its name."""
    out = None
    for name, kind in relations:
        part = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def load_landing_folder(spark: SparkSession, landing_root: str, warehouse_root: str,
                        as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Reload raw.raw_products and raw.raw_sales from every batch of a real landing folder.

    Rejected batches are listed in reports, and their rows kept in raw.quarantine. Returns the
    load report: one row per landed batch, loaded or skipped.
    """
    from shoplake.plans.models import SalesModels

    models = SalesModels.from_landing(spark, landing_root, as_of)
    scan = landing.stage_scan(models.listing, [models.product_feed, *models.sale_feeds], whole_folder=True)
    report = landing.load_report(scan, [models.raw_products_load, models.raw_sales_load])
    publish.publish_table(spark, models.raw_products, "raw", "raw_products", warehouse_root)
    publish.publish_table(spark, models.raw_sales, "raw", "raw_sales", warehouse_root)
    loads = {"raw_products": models.raw_products_load, "raw_sales": models.raw_sales_load}
    report_rejected(spark, loads, warehouse_root)
    quarantine(spark, loads, warehouse_root)
    return report


def nightly_from_landing(spark: SparkSession, landing_root: str, warehouse_root: str,
                         as_of: str | dt.datetime = DEFAULT_AS_OF, fail_on_tests: bool = False) -> dict:
    """Load a landing folder, gate on freshness, publish the models, then test them.

    Returns the load report, the test report and the published row counts.
    """
    loads = materialize(load_landing_folder(spark, landing_root, warehouse_root, as_of), "load-report")
    tests = build_marts(spark, spark.table("raw.raw_products"), spark.table("raw.raw_sales"),
                        warehouse_root, as_of, report_only=not fail_on_tests)
    return {"loads": loads, "tests": tests, "published": published_counts(spark)}
