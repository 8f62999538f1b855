"""Laws that tie the jobs together: totals agree, nothing is lost between load, skip and scan."""

import pytest
from pyspark.sql import functions as F

from shoplake.plans import from_tables
from shoplake.plans.models import SalesModels
from shoplake.sources import landing
from shoplake.sources.tables import read_table
from tests.helpers import data_dir, diff


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return data_dir(request.param)


def test_metric_totals_agree(spark, folder):
    row = from_tables.metric_grand_totals(spark, folder).collect()[0]
    assert row.total_revenue == row.total_monthly_revenue == row.total_category_sales


def test_month_by_category_rolls_up(spark, folder):
    mc = from_tables.monthly_category_revenue(spark, folder)
    by_month = mc.groupBy("order_month").agg(F.sum("total_revenue").cast("decimal(38,2)").alias("t"))
    assert not diff(by_month.collect(), from_tables.monthly_revenue(spark, folder).collect())
    by_cat = mc.groupBy("category").agg(F.sum("total_revenue").cast("decimal(38,2)").alias("t"))
    assert not diff(by_cat.collect(), from_tables.sales_by_category(spark, folder).collect())


def test_scan_load_and_skip_account_for_every_row(spark, folder):
    m = SalesModels.from_tables(spark, folder)
    feeds = {"raw_products": [m.product_feed], "raw_sales": m.sale_feeds}
    scan = landing.stage_scan(read_table(spark, folder, "landing_files"), [m.product_feed, *m.sale_feeds])
    skipped = landing.skipped_files(scan, [m.raw_products_load, m.raw_sales_load])
    loaded = {"raw_products": m.raw_products.count(), "raw_sales": m.raw_sales.count()}
    for table, table_feeds in feeds.items():
        feed_rows = sum(f.count() for f in table_feeds)
        scanned = scan.where(F.col("table_name") == table).agg(F.sum("rows")).collect()[0][0]
        skipped_rows = skipped.where(F.col("table_name") == table).agg(F.sum("rows_skipped")).collect()[0][0]
        assert scanned == feed_rows
        assert loaded[table] + (skipped_rows or 0) == feed_rows


def test_selected_batches_partition_the_load(spark, folder):
    parts = [from_tables.load_selected_batches(spark, folder, lo, hi)
             for lo, hi in (("1900-01-01", "2025-06-30"), ("2025-07-01", "2025-12-31"), ("2026-01-01", "2999-12-31"))]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert not diff(union.collect(), from_tables.raw_sales_load(spark, folder).collect())


def test_extract_load_report_matches_tables(spark, folder, tmp_path):
    result = from_tables._extract_load(spark, folder, str(tmp_path))
    totals = {r.table_name: r.n for r in
              result.report.groupBy("table_name").agg(F.sum("rows_loaded").alias("n")).collect()}
    assert totals["raw_products"] == spark.table("raw.raw_products").count()
    assert totals["raw_sales"] == spark.table("raw.raw_sales").count()
    assert result.report.where(F.col("file_path").endswith("_20260715_000000.parquet")).count() == 2


def test_views_follow_republished_tables(spark, tmp_path):
    first = from_tables.publish_view(spark, data_dir("sf0.001"), str(tmp_path / "w1"))
    assert not diff(first.collect(), from_tables.monthly_revenue(spark, data_dir("sf0.001")).collect())
    m = SalesModels.from_tables(spark, data_dir("odd"))
    from shoplake.plans import publish
    publish.publish_table(spark, m.stg_products, "staging", "stg_products", str(tmp_path / "w2"))
    publish.publish_table(spark, m.stg_sales, "staging", "stg_sales", str(tmp_path / "w2"))
    after = spark.table("analytics.vw_mom_revenue").collect()
    assert not diff(after, from_tables.monthly_revenue(spark, data_dir("odd")).collect())
