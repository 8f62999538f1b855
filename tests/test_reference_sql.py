"""Every query with a reference SQL statement matches DuckDB over the same tables."""

import pytest

from shoplake.plans import from_tables
from shoplake.plans.reference_sql import reference_names, reference_sql
from tests.helpers import data_dir, diff, duckdb_rows

# Queries compared on the tables with nulls, repeated rows and repeated keys too.
ODD_CHECKED = ["raw_products_load", "raw_sales_load", "stg_products", "stg_sales", "fct_revenue",
               "monthly_revenue", "sales_by_category", "dedup_sales", "check_not_null", "cast_failures",
               "skip_bad_files", "duplicate_landings", "category_mom_growth",
               "customer_walk_in_share", "customer_cohorts", "bought_together",
               "total_revenue_metric", "revenue_by_order", "metric_grand_totals", "publish_view"]


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sf001(spark, name):
    folder = data_dir("sf0.01")
    got = getattr(from_tables, name)(spark, folder).collect()
    assert not diff(got, duckdb_rows(folder, reference_sql(name)))


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_matches_reference_odd(spark, name):
    folder = data_dir("odd")
    got = getattr(from_tables, name)(spark, folder).collect()
    assert not diff(got, duckdb_rows(folder, reference_sql(name)))


def test_monthly_revenue_is_ordered(spark):
    months = [r.order_month for r in from_tables.monthly_revenue(spark, data_dir("odd")).collect()]
    present = [m for m in months if m is not None]
    assert present == sorted(present)
    assert None not in months[: len(present)]


@pytest.mark.parametrize("job, table", [
    ("raw_products_load", "raw.raw_products"), ("raw_sales_load", "raw.raw_sales"), ("stg_products", "staging.stg_products"),
    ("stg_sales", "staging.stg_sales"), ("dim_products", "analytics.dim_products"), ("fct_sales", "analytics.fct_sales")])
def test_job_replaces_its_table(spark, job, table):
    for folder in ("sf0.001", "odd"):
        getattr(from_tables, job)(spark, data_dir(folder))
    assert not diff(spark.table(table).collect(), duckdb_rows(data_dir("odd"), reference_sql(job)))


def test_category_view_matches_its_model(spark):
    from_tables.publish_view(spark, data_dir("odd"))
    assert not diff(spark.table("analytics.vw_sales_by_prod_ctgry").collect(),
                    duckdb_rows(data_dir("odd"), reference_sql("sales_by_category")))


@pytest.mark.parametrize("job, view", [("fct_revenue", "fct_revenue"), ("monthly_revenue", "vw_mom_revenue"),
                                       ("sales_by_category", "vw_sales_by_prod_ctgry")])
def test_job_publishes_its_view(spark, job, view):
    spark.sql(f"DROP VIEW IF EXISTS analytics.{view}")
    getattr(from_tables, job)(spark, data_dir("odd"))
    assert not diff(spark.table(f"analytics.{view}").collect(), duckdb_rows(data_dir("odd"), reference_sql(job)))


def test_staging_is_written_once_per_state_of_the_landed_files(spark, tmp_path):
    import shutil
    for table in ("product_feed", "sale_feed", "legacy_sale_feed"):
        shutil.copyfile(f"{data_dir('odd')}/{table}.parquet", tmp_path / f"{table}.parquet")
    staged = lambda: spark.table("staging.stg_sales").inputFiles()
    first = from_tables.monthly_revenue(spark, str(tmp_path)).collect()
    files = staged()
    assert not diff(from_tables.monthly_revenue(spark, str(tmp_path)).collect(), first) and staged() == files
    # Another job replaces the table from other files; more sales land.
    from_tables.stg_sales(spark, data_dir("sf0.001"))
    assert not diff(from_tables.monthly_revenue(spark, str(tmp_path)).collect(), first) and staged() != files
    shutil.copyfile(f"{data_dir('sf0.001')}/sale_feed.parquet", tmp_path / "sale_feed.parquet")
    got = from_tables.monthly_revenue(spark, str(tmp_path)).collect()
    assert not diff(got, duckdb_rows(str(tmp_path), reference_sql("monthly_revenue")))
