"""Every job and report as a function of (spark, data_dir).

``data_dir`` holds one Parquet dataset per input table: product_feed,
sale_feed, legacy_sale_feed, catalog_csv, category_list and landing_files.
Each function reads only the tables it needs and returns a lazy DataFrame
(some first write small intermediate results to the checkpoint folder).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.functions.text import parse_bigint_text
from shoplake.operators import quality
from shoplake.operators.history import HistoryStore
from shoplake.operators.joins import materialize, small_side
from shoplake.operators.metrics import metric, metric_totals
from shoplake.plans import analysis, backfill, customers, forecast, generate, history, jobs, marts, publish, recommendations, restatements
from shoplake.plans.archive import SalesArchive
from shoplake.plans.models import SalesModels
from shoplake.session import scratch_dir
from shoplake.sources import csv_text, landing, raw_load
from shoplake.sources import conform
from shoplake.sources.tables import read_table
from shoplake import schemas


def _models(spark: SparkSession, data_dir: str) -> SalesModels:
    return SalesModels.from_tables(spark, data_dir)


def _published(spark: SparkSession, df: DataFrame, schema: str, table: str) -> DataFrame:
    """Replace table ``schema.table`` with ``df`` and read it back by name."""
    return spark.table(publish.publish_table(spark, df, schema, table, scratch_dir(spark, "warehouse")))


def _published_view(spark: SparkSession, data_dir: str, view: str, warehouse_root: str | None = None) -> DataFrame:
    """Bring the staging tables up to date, replace the views over them, and read ``view`` by name."""
    root = warehouse_root or scratch_dir(spark, "warehouse")
    _stage(spark, data_dir, root)
    publish.publish_views(spark, root)
    return spark.table(f"analytics.{view}")


def _stage(spark: SparkSession, data_dir: str, root: str) -> None:
    """Publish both staging tables, unless they were made from the very files that are there now."""
    m = _models(spark, data_dir)
    feeds = ("product_feed", "sale_feed", "legacy_sale_feed")
    state = f"{m.as_of} {publish.source_state(spark, [f'{data_dir}/{feed}.parquet' for feed in feeds])}"
    for table in ("stg_products", "stg_sales"):
        if publish.published_state(spark, f"staging.{table}") != state:
            publish.publish_table(spark, getattr(m, table), "staging", table, root, state)


# Raw layer -----------------------------------------------------------------

def raw_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw products from every accepted landed product file.

    Replaces table raw.raw_products and returns it. Rejected files are listed in a report table.
    """
    load = _models(spark, data_dir).raw_products_load
    jobs.report_rejected(spark, {"raw_products": load}, scratch_dir(spark, "warehouse"))
    return _published(spark, load.rows, "raw", "raw_products")


def raw_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw sales from every accepted landed sales file, both export formats.

    Replaces table raw.raw_sales and returns it. Rejected files are listed in a report table.
    """
    load = _models(spark, data_dir).raw_sales_load
    jobs.report_rejected(spark, {"raw_sales": load}, scratch_dir(spark, "warehouse"))
    return _published(spark, load.rows, "raw", "raw_sales")


def conform_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older text export in the raw sales layout, invalid values as NULL, with source_file."""
    legacy = read_table(spark, data_dir, "legacy_sale_feed")
    target = schemas.RAW_SALES
    no_load_time = type(target)([f for f in target.fields if f.name != schemas.RAW_SALES_LOAD_TIME])
    return conform.conform_by_name(legacy, no_load_time, keep=("source_file",))


def _feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, t) for t in ("product_feed", "sale_feed", "legacy_sale_feed")]


def stage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed Parquet files under each table prefix with their row counts."""
    return landing.stage_scan(read_table(spark, data_dir, "landing_files"), _feeds(spark, data_dir))


def skip_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files a raw load skips, with the reason and the rows skipped.

    The skipped rows are kept in table raw.quarantine, with their file and values as landed.
    """
    m = _models(spark, data_dir)
    jobs.quarantine(spark, _loads(m), scratch_dir(spark, "warehouse"))
    scan = landing.stage_scan(read_table(spark, data_dir, "landing_files"), _feeds(spark, data_dir))
    return landing.skipped_files(scan, [m.raw_products_load, m.raw_sales_load])


def recover_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows recovered from each rejected file, and rows held back for repair.

    Replaces both raw tables, now with the recovered rows, and the repair table.
    """
    return jobs.recover_rejected(spark, _loads(_models(spark, data_dir)), scratch_dir(spark, "warehouse"))


def _loads(m: SalesModels) -> dict[str, raw_load.RawLoad]:
    return {"raw_products": m.raw_products_load, "raw_sales": m.raw_sales_load}


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values failing their target type, per landed file and column."""
    product, sale, legacy = _feeds(spark, data_dir)
    return raw_load.cast_failures({"raw_products": [product], "raw_sales": [sale, legacy]})


def compact_landing(spark: SparkSession, data_dir: str, archive_root: str | None = None) -> DataFrame:
    """Take all newly landed sales into the monthly archive; its rows and files per month."""
    load = _models(spark, data_dir).raw_sales_load
    jobs.report_rejected(spark, {"raw_sales": load}, scratch_dir(spark, "warehouse"))
    archive = SalesArchive(spark, archive_root or scratch_dir(spark, "sales-archive"))
    archive.add(load.traced_rows)
    return archive.report()


# Staging and marts ----------------------------------------------------------

def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged products: one row per product and update time, upper-cased names, build time.

    Replaces table staging.stg_products and returns it.
    """
    return _published(spark, _models(spark, data_dir).stg_products, "staging", "stg_products")


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sales: every raw sale with a hashed order id, renamed, amounts zero-filled.

    Replaces table staging.stg_sales and returns it.
    """
    return _published(spark, _models(spark, data_dir).stg_sales, "staging", "stg_sales")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: staged versions with a price tier, without the audit column.

    Replaces table analytics.dim_products and returns it.
    """
    return _published(spark, _models(spark, data_dir).dim_products, "analytics", "dim_products")


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact: the staged sale rows without the audit column.

    Replaces table analytics.fct_sales and returns it.
    """
    return _published(spark, _models(spark, data_dir).fct_sales, "analytics", "fct_sales")


def fct_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per sale line at catalogue price, once per matching product version.

    Publishes the staging tables and view analytics.fct_revenue, and returns the view.
    """
    return _published_view(spark, data_dir, "fct_revenue")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue-price revenue per calendar month of the sale, ascending by month.

    Publishes the staging tables and view analytics.vw_mom_revenue, and returns the view.
    """
    return _published_view(spark, data_dir, "vw_mom_revenue")


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue-price sales per product category; unmatched sales in the NULL category.

    Publishes the staging tables and view analytics.vw_sales_by_prod_ctgry, and returns the view.
    """
    return _published_view(spark, data_dir, "vw_sales_by_prod_ctgry")


def latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per product: its newest staged version."""
    return _models(spark, data_dir).latest_products


def dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sales without duplicate transactions: the newest row per order id."""
    return _models(spark, data_dir).dedup_sales


def monthly_revenue_latest_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with each sale priced once, at its product's newest version."""
    m = _models(spark, data_dir)
    return marts.monthly_revenue_at_latest(m.stg_sales, m.latest_products_side)


def monthly_revenue_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue over deduplicated sales, priced at each product's newest version."""
    m = _models(spark, data_dir)
    return marts.monthly_revenue_at_latest(m.dedup_sales, m.latest_products_side)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue as it stood at every month-end close, and its change since the close before."""
    m = _models(spark, data_dir)
    return restatements.revenue_restatements(m.raw_sales_load.traced_rows, m.latest_products_side)


# Metrics ---------------------------------------------------------------------

def total_revenue_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue metric per product id."""
    m = _models(spark, data_dir)
    return metric(marts.revenue_by_product(m.stg_sales, m.stg_products_side), "revenue", "total_revenue", ["product_id"])


def revenue_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue metric per order id."""
    m = _models(spark, data_dir)
    lines = marts.revenue_over_versions(m.stg_sales.select("order_id", "product_id", "quantity"), m.stg_products_side)
    return metric(lines, "revenue", "total_revenue", ["order_id"])


def total_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue metric sliced by ``month`` (the order_month column)."""
    return metric(_models(spark, data_dir).monthly_revenue, "total_revenue", "total_monthly_revenue",
                  ["month"], aliases={"month": "order_month"})


def total_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category sales metric per category."""
    return metric(_models(spark, data_dir).sales_by_category, "total_sales", "total_category_sales",
                  ["category"])


def metric_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three metrics with no dimension, side by side in one row."""
    m = _models(spark, data_dir)
    return metric_totals([(marts.revenue_by_product(m.stg_sales, m.stg_products_side), "revenue", "total_revenue"),
                          (m.monthly_revenue, "total_revenue", "total_monthly_revenue"),
                          (m.sales_by_category, "total_sales", "total_category_sales")])


# Reports -----------------------------------------------------------------------

def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with growth against the previous calendar month."""
    return analysis.with_mom_growth(_models(spark, data_dir).monthly_revenue)


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue-price revenue per calendar month and product category."""
    m = _models(spark, data_dir)
    return analysis.monthly_category_revenue(m.stg_sales, m.stg_products_side)


def category_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth within each product category."""
    m = _models(spark, data_dir)
    return analysis.with_mom_growth(analysis.monthly_category_revenue(m.stg_sales, m.stg_products_side),
                                    ("category",))


def sales_by_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined sale rows and catalogue-price sales per product price tier."""
    m = _models(spark, data_dir)
    return analysis.sales_by_price_level(m.stg_sales, m.dim_products_side)


def revenue_vs_recorded_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, catalogue-price revenue beside the amounts recorded on the sales."""
    m = _models(spark, data_dir)
    return analysis.revenue_vs_recorded(m.stg_sales, m.stg_products_side)


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted sales file, how many sales landed over 30 days late and the longest delay."""
    return analysis.late_landings(_models(spark, data_dir).raw_sales_load.traced_rows)


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined sale rows and catalogue-price revenue per customer id."""
    m = _models(spark, data_dir)
    return analysis.customer_revenue(m.stg_sales, m.stg_products_side)


def customer_walk_in_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's sales made to the walk-in customer."""
    return customers.walk_in_share(_models(spark, data_dir).dedup_sales)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month bought in each later month."""
    return customers.customer_cohorts(_models(spark, data_dir).dedup_sales)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity of each product expected to be sold next month, with the usual error of such forecasts."""
    m = _models(spark, data_dir)
    return forecast.demand_forecast(m.dedup_sales, m.as_of)


def product_recommendations(spark: SparkSession, data_dir: str, held_out_from: str = "2026-04-01 00:00:00") -> DataFrame:
    """Up to ten products for each customer that they haven't bought yet, best first.

    Table reports.recommendation_quality tells how many of the products recommended from the
    purchases before ``held_out_from`` were bought afterwards.
    """
    m = _models(spark, data_dir)
    bought = materialize(recommendations.purchases(m.dedup_sales), "purchases")
    catalogue = materialize(recommendations.newest_catalogue(m.raw_products_load), "catalogue")
    quality = recommendations.recommendation_quality(bought, catalogue, held_out_from)
    publish.publish_table(spark, quality, "reports", "recommendation_quality", scratch_dir(spark, "warehouse"))
    return recommendations.recommend(bought, catalogue)


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different customers who bought on each day, and in the 7 and 30 days up to it."""
    return customers.active_customers(_models(spark, data_dir).dedup_sales)


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity sold in the four weeks before and after each price change of a product."""
    m = _models(spark, data_dir)
    first, last = m.raw_sales_load.files.where("status = 'loaded'").agg(F.min("extracted_at"), F.max("extracted_at")).first()
    never = dt.datetime(1970, 1, 1)
    return analysis.price_change_effect(m.product_history_no_deletes, m.dedup_sales, first or never, last or never)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that the same customer buys on the same day, with their lift over chance."""
    return customers.bought_together(_models(spark, data_dir).dedup_sales)


def legacy_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows, quantity and amount per month and channel from the accepted older text exports."""
    legacy = read_table(spark, data_dir, "legacy_sale_feed")
    load = raw_load.load_raw([legacy], schemas.RAW_SALES, schemas.RAW_SALES_LOAD_TIME, keep=("channel",))
    return analysis.channel_sales(load.traced_rows)


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales ids landed in two or more files, over all files whether accepted or not."""
    sale = read_table(spark, data_dir, "sale_feed").select(
        "sales_id", F.col("source_file").alias("file_path"), "extracted_at")
    legacy = read_table(spark, data_dir, "legacy_sale_feed")
    legacy_ids = legacy.select(parse_bigint_text("SALES_ID")[0].alias("sales_id"),
                               F.col("SOURCE_FILE").alias("file_path"),
                               F.col("EXTRACTED_AT").alias("extracted_at"))
    return analysis.duplicate_landings(sale.unionByName(legacy_ids))


def load_selected_batches(spark: SparkSession, data_dir: str, from_date: str = "2026-01-01",
                          to_date: str = "2026-03-31") -> DataFrame:
    """Raw sales from only the landed files whose date folder lies in [from_date, to_date]."""
    feeds = []
    for name, col in (("sale_feed", "source_file"), ("legacy_sale_feed", "SOURCE_FILE")):
        feed = read_table(spark, data_dir, name)
        # The plain range on the path reaches the scan; the dates decide.
        near = (F.col(col) >= f"raw/raw_sales/{from_date}") & (F.col(col) < f"raw/raw_sales/{to_date}0")
        feeds.append(feed.where(near & raw_load.folder_date(col).between(F.lit(from_date).cast("date"),
                                                                  F.lit(to_date).cast("date"))))
    return raw_load.load_raw_sales(feeds).rows


def check_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged categories not in the reference category list."""
    return analysis.unknown_categories(_models(spark, data_dir).stg_products,
                                       read_table(spark, data_dir, "category_list"))


# Data tests ----------------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven declared not-NULL tests with their NULL row counts."""
    m = _models(spark, data_dir)
    return quality.not_null_report(not_null_tests(m))


def not_null_tests(m: SalesModels):
    """The declared not-NULL tests as (relation, name, columns)."""
    return [
        (m.stg_products, "stg_products", ["product_id"]),
        (m.stg_sales, "stg_sales", ["order_id"]),
        (m.dim_products, "dim_products", ["product_id", "product_name", "price"]),
        (m.fct_sales, "fct_sales", ["order_id", "product_id", "customer_id", "quantity",
                                    "unit_price", "total_amt"]),
    ]


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact values outside the accepted range, one row per value."""
    return quality.out_of_range(_models(spark, data_dir).fct_sales, "order_id",
                                ["quantity", "unit_price", "total_amt"])


def check_negative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue lines below zero."""
    return quality.negative_values(_models(spark, data_dir).fct_revenue, "order_id", "revenue")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose product id names no product in the dimension."""
    m = _models(spark, data_dir)
    return quality.orphans(m.fct_sales, m.dim_products, "product_id", ["order_id", "product_id"])


def check_unique_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order ids seen more than once, with their counts."""
    return quality.repeated_keys(_models(spark, data_dir).stg_sales, "order_id")


def check_unique_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension keys with more than one row, with their counts."""
    return quality.repeated_keys(_models(spark, data_dir).dim_products, "product_id")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and NULL counts of every column of both raw tables."""
    m = _models(spark, data_dir)
    return quality.null_rows(m.raw_products, "raw_products", schemas.RAW_PRODUCTS.fieldNames()).unionByName(
        quality.null_rows(m.raw_sales, "raw_sales", schemas.RAW_SALES.fieldNames()))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of both raw tables from their newest update time at as_of."""
    m = _models(spark, data_dir)
    return quality.source_freshness([("raw_products", m.raw_products), ("raw_sales", m.raw_sales)],
                                    as_of=m.as_of)


def epoch_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of both raw tables when update times are read as rescaled epoch seconds."""
    m = _models(spark, data_dir)
    return quality.rescaled_freshness([("raw_products", m.raw_products), ("raw_sales", m.raw_sales)],
                                      as_of=m.as_of)


# History -------------------------------------------------------------------------

def product_history(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Type-2 product history over the accepted extracts, closing deleted products.

    Takes the extracts that the stored history lacks into the store and returns what it then holds.
    """
    store = HistoryStore(spark, store_root or scratch_dir(spark, "product-history-store"))
    return history.take_in_extracts(store, _models(spark, data_dir).raw_products_load.traced_rows)


def product_history_no_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 product history that keeps versions of absent products open."""
    return _models(spark, data_dir).product_history_no_deletes


def products_as_of(spark: SparkSession, data_dir: str, point_in_time: str = "2026-01-15 00:00:00") -> DataFrame:
    """The catalogue as it stood at ``point_in_time``."""
    return history.products_as_of(_models(spark, data_dir).product_history, point_in_time)


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change in the product history, with the change in percent."""
    return analysis.product_price_changes(_models(spark, data_dir).product_history)


def sales_at_historical_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sales priced at the product version valid at the time of sale."""
    m = _models(spark, data_dir)
    return history.sales_at_historical_price(m.stg_sales, m.product_history_side)


# Catalogue CSV and generated sales -------------------------------------------------

def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product records parsed from the catalogue CSV lines. Unreadable files are listed in a report table."""
    lines = read_table(spark, data_dir, "catalog_csv")
    jobs.report_rows(spark, csv_text.unclosed_files(lines), "csv_files_with_an_unclosed_quote", scratch_dir(spark, "warehouse"))
    return csv_text.parse_catalog(lines).drop("record_line")


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per product id from the catalogue CSV, last record of an id winning."""
    return generate.price_lookup(csv_text.parse_catalog(read_table(spark, data_dir, "catalog_csv")))


def generate_sales(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 7,
                   out_path: str | None = None) -> DataFrame:
    """n repeatable sales from the catalogue prices, also written as a CSV file."""
    prices = generate.price_lookup(csv_text.parse_catalog(read_table(spark, data_dir, "catalog_csv")))
    sales = generate.generate_sales(spark, prices, n=n, seed=seed)
    csv_text.write_csv(sales, out_path or scratch_dir(spark, "generated-sales"))
    return sales


def csv_sink(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The raw products written as CSV (replacing earlier output) and read back."""
    path = out_path or scratch_dir(spark, "raw-products-csv")
    csv_text.write_csv(_models(spark, data_dir).raw_products, path)
    return csv_text.read_csv(spark, path, schemas.RAW_PRODUCTS)


# Publishing and whole jobs -------------------------------------------------------

def _publish_models(spark: SparkSession, m: SalesModels, root: str) -> list[tuple[str, str]]:
    published = []
    for model in ("stg_products", "stg_sales", "dim_products", "fct_sales"):
        schema = publish.schema_name(publish.MODEL_SCHEMAS[model])
        publish.publish_table(spark, getattr(m, model), schema, model, root)
        published.append((schema, model))
    return published


def publish_table(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Publish the four table models in their schemas; report rows read back by name."""
    root = warehouse_root or scratch_dir(spark, "warehouse")
    published = _publish_models(spark, _models(spark, data_dir), root)
    out = None
    for schema, table in published:
        part = spark.table(f"{schema}.{table}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def publish_view(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Publish the staging tables and the three views; read monthly revenue through its view."""
    return _published_view(spark, data_dir, "vw_mom_revenue", warehouse_root)


def parquet_land(spark: SparkSession, data_dir: str, landing_root: str | None = None,
                 as_of: str = raw_load.DEFAULT_AS_OF) -> DataFrame:
    """Land the current product table (its newest extract) as a new dated batch; read it back."""
    root = landing_root or scratch_dir(spark, "landing")
    source = jobs.newest_extract(read_table(spark, data_dir, "product_feed"))
    rel = jobs.land_batch(source.select(*schemas.PRODUCT_FILE.fieldNames()), root, "raw_products", as_of)
    folder = rel.rsplit("/", 1)[0] + "/"
    return spark.read.parquet(f"{root}/{rel}").withColumn("landed_path", F.lit(folder))


def _extract_load(spark: SparkSession, data_dir: str, root: str) -> jobs.ExtractLoad:
    return jobs.extract_load(
        spark, read_table(spark, data_dir, "product_feed"),
        [read_table(spark, data_dir, "sale_feed"), read_table(spark, data_dir, "legacy_sale_feed")],
        read_table(spark, data_dir, "landing_files"), f"{root}/landing", f"{root}/warehouse")


def extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the newest extracts, reload both raw tables from every batch; the load report."""
    return _extract_load(spark, data_dir, scratch_dir(spark, "extract-load")).report


def build_marts(spark: SparkSession, data_dir: str, bypass_tests: bool = False) -> DataFrame:
    """Freshness gate, publish staging, marts and views, then the fifteen declared tests."""
    m = _models(spark, data_dir)
    return jobs.build_marts(spark, m.raw_products, m.raw_sales, scratch_dir(spark, "warehouse"),
                            m.as_of, bypass_tests=bypass_tests)


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and load, then build and test; rows read back from each of the nine published names."""
    root = scratch_dir(spark, "nightly")
    jobs.report_rows(spark, _extract_load(spark, data_dir, root).report.where("status = 'skipped'"), "skipped_files", f"{root}/warehouse")
    tests = jobs.build_marts(spark, spark.table("raw.raw_products"), spark.table("raw.raw_sales"), f"{root}/warehouse")
    jobs.report_rows(spark, tests.where("status = 'fail'"), "failed_data_tests", f"{root}/warehouse")
    return jobs.published_counts(spark)


def backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each month's scheduled run would have loaded, gated and tested, over the files landed until then.

    Rejected files and failed tests of each run are listed in report tables.
    """
    root, m = scratch_dir(spark, "warehouse"), _models(spark, data_dir)
    runs = materialize(backfill.backfill_runs(m.raw_products_load, m.raw_sales_load), "backfill-runs")
    jobs.report_rejected(spark, _loads(m), root)
    jobs.report_rows(spark, backfill.failed_tests(runs), "failed_tests_of_past_runs", root)
    return runs.drop("failures_by_test")


def data_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nineteen data tests (declared and described) over the models.

    The tests read the published staging tables, which are first brought up to date.
    """
    _stage(spark, data_dir, scratch_dir(spark, "warehouse"))
    stg, products = spark.table("staging.stg_sales"), small_side(spark.table("staging.stg_products"), write=False)
    fct, dim = marts.fct_sales(stg), marts.dim_products(products.df)
    return jobs.declared_tests(products.df, stg, dim, fct, marts.fct_revenue(stg, products)).unionByName(
        jobs.described_tests(stg, dim, fct))
