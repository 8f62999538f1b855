"""Queries without reference SQL, checked against brute force or exact round trips."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from shoplake.plans import from_tables
from shoplake.plans.models import SalesModels
from shoplake.sources.tables import read_table
from tests.csv_reference import catalog_rows
from tests.helpers import data_dir, diff


def test_historical_price_brute_force(spark):
    folder = data_dir("odd")
    m = SalesModels.from_tables(spark, folder)
    versions = defaultdict(list)
    for v in m.product_history.collect():
        versions[v.product_id].append(v)
    expected = []
    for s in m.stg_sales.collect():
        price = None
        for v in versions.get(s.product_id, []):
            if s.dt_ordered is not None and v.valid_from <= s.dt_ordered and (v.valid_to is None or s.dt_ordered < v.valid_to):
                price = v.price
        revenue = None if price is None or s.quantity is None else s.quantity * price
        expected.append((s.order_id, s.product_id, s.dt_ordered, s.quantity, price, revenue))
    got = from_tables.sales_at_historical_price(spark, folder).collect()
    assert not diff(got, expected)


def test_products_as_of_brute_force(spark):
    folder = data_dir("sf0.01")
    history = SalesModels.from_tables(spark, folder).product_history.collect()
    t = dt.datetime(2026, 1, 15)
    expected = [(v.product_id, v.product_name, v.price, v.category, v.valid_from) for v in history
                if v.valid_from <= t and (v.valid_to is None or t < v.valid_to)]
    got = from_tables.products_as_of(spark, folder).collect()
    assert not diff(got, expected)
    assert len({r.product_id for r in got}) == len(got)


def test_price_lookup_brute_force(spark):
    folder = data_dir("odd")
    lines = read_table(spark, folder, "catalog_csv").collect()
    files = defaultdict(list)
    for r in sorted(lines, key=lambda r: (r.file_name, r.line_no)):
        files[r.file_name].append(r.line)
    last = {}
    for row in catalog_rows(dict(sorted(files.items()))):
        if row[1] is not None:
            last[row[1]] = row[3]
    got = from_tables.price_lookup(spark, folder).collect()
    assert not diff(got, list(last.items()))


def test_parquet_land_round_trip(spark, tmp_path):
    folder = data_dir("sf0.01")
    got = from_tables.parquet_land(spark, folder, str(tmp_path / "landing"))
    feed = read_table(spark, folder, "product_feed")
    newest = feed.agg(F.max("extracted_at")).collect()[0][0]
    expected = feed.where(F.col("extracted_at") == newest).drop("source_file", "extracted_at").collect()
    assert not diff(got.drop("landed_path").collect(), expected)
    assert {r.landed_path for r in got.collect()} == {"raw/raw_products/2026-07-15/"}
    assert (tmp_path / "landing" / "raw" / "raw_products" / "2026-07-15" / "raw_products_20260715_000000.parquet").exists()


def test_published_tables_hold_the_models(spark, tmp_path):
    folder = data_dir("sf0.001")
    m = SalesModels.from_tables(spark, folder)
    got = {(r.schema_name, r.table_name): r.row_count
           for r in from_tables.publish_table(spark, folder, str(tmp_path)).collect()}
    assert got == {("staging", "stg_products"): m.stg_products.count(), ("staging", "stg_sales"): m.stg_sales.count(),
                   ("analytics", "dim_products"): m.dim_products.count(), ("analytics", "fct_sales"): m.fct_sales.count()}


def test_nightly_counts(spark):
    folder = data_dir("sf0.001")
    counts = {r.relation: r.row_count for r in from_tables.nightly_run(spark, folder).collect()}
    m = SalesModels.from_tables(spark, folder)
    feed_newest = lambda name: read_table(spark, folder, name).where(
        F.col("extracted_at") == read_table(spark, folder, name).agg(F.max("extracted_at")).collect()[0][0])
    products = m.raw_products.count() + feed_newest("product_feed").count()
    assert counts["raw.raw_products"] == products
    assert counts["raw.raw_sales"] == m.raw_sales.count() + feed_newest("sale_feed").count()
    assert counts["analytics.fct_sales"] == counts["staging.stg_sales"] == counts["raw.raw_sales"]
    assert counts["staging.stg_products"] == counts["analytics.dim_products"] == m.stg_products.count()
    assert counts["analytics.vw_mom_revenue"] == m.monthly_revenue.count()


def test_price_changes_brute_force(spark):
    from decimal import Decimal, ROUND_HALF_UP
    folder = data_dir("sf0.01")
    by_product = defaultdict(list)
    for v in SalesModels.from_tables(spark, folder).product_history.collect():
        by_product[v.product_id].append(v)
    expected = []
    for pid, versions in by_product.items():
        versions.sort(key=lambda v: v.valid_from)
        for prev, cur in zip(versions, versions[1:]):
            if prev.price == cur.price:
                continue
            pct = None
            if prev.price not in (None, 0) and cur.price is not None:
                pct = (100 * (cur.price - prev.price) / prev.price).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            expected.append((pid, cur.valid_from, prev.price, cur.price, pct))
    got = from_tables.product_price_changes(spark, folder).collect()
    assert expected and not diff(got, expected)


def test_landing_never_overwrites_a_batch(spark, tmp_path):
    import pytest
    from shoplake.plans import jobs
    feed = read_table(spark, data_dir("sf0.001"), "product_feed").drop("source_file", "extracted_at")
    jobs.land_batch(feed, str(tmp_path), "raw_products", "2026-07-15 00:00:00")
    with pytest.raises(Exception):
        jobs.land_batch(feed, str(tmp_path), "raw_products", "2026-07-15 00:00:00")
    landed = spark.read.parquet(str(tmp_path / "raw/raw_products/2026-07-15/raw_products_20260715_000000.parquet"))
    assert landed.count() == feed.count()


def test_failed_publish_keeps_the_previous_table(spark, tmp_path):
    import pytest
    from shoplake.plans import publish
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    publish.publish_table(spark, good, "staging", "publish_probe", str(tmp_path))
    # Made-up failing rows: the cast raises while the new version is being written.
    bad = spark.createDataFrame([(3, "not a number")], "id long, v string").select(
        "id", F.col("v").cast("int").cast("string").alias("v"))
    with pytest.raises(Exception):
        publish.publish_table(spark, bad, "staging", "publish_probe", str(tmp_path))
    assert sorted(r.id for r in spark.table("staging.publish_probe").collect()) == [1, 2]
