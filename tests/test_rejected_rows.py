"""Rows of rejected files: none is lost, and the good ones can be recovered."""

import pytest
from pyspark.sql import functions as F

from shoplake.plans import from_tables
from shoplake.sources.tables import read_table
from tests.helpers import data_dir


def _landed(spark, folder, table):
    feeds = {"raw_products": ["product_feed"], "raw_sales": ["sale_feed", "legacy_sale_feed"]}[table]
    return sum(read_table(spark, folder, f).count() for f in feeds)


def test_raw_tables_and_quarantine_hold_every_landed_row(spark):
    folder = data_dir("odd")
    skipped = from_tables.skip_bad_files(spark, folder).where("reason = 'bad_value'").collect()
    kept = spark.table("raw.quarantine").cache()
    for table, load in (("raw_products", from_tables.raw_products_load), ("raw_sales", from_tables.raw_sales_load)):
        held = kept.where(F.col("table_name") == table)
        assert load(spark, folder).count() + held.count() == _landed(spark, folder, table)
        assert {r.file_path for r in held.select("file_path").distinct().collect()} == {r.file_path for r in skipped if r.table_name == table}
        listed = spark.table(f"reports.rejected_files_of_{table}")
        assert listed.count() == sum(r.table_name == table for r in skipped)
    # Values stay as they landed, in both export formats.
    legacy = read_table(spark, folder, "legacy_sale_feed").join(kept.select(F.col("file_path").alias("SOURCE_FILE")).distinct(), "SOURCE_FILE")
    texts = lambda rows: sorted(str((r.SALES_ID, r.QTY, r.CHANNEL)) for r in rows.collect())
    got = kept.where("landed['CHANNEL'] is not null or map_contains_key(landed, 'CHANNEL')").select(
        *[F.col("landed")[c].alias(c) for c in ("SALES_ID", "QTY", "CHANNEL")])
    assert texts(got) == texts(legacy) != []


@pytest.mark.parametrize("table", ["raw_products", "raw_sales"])
def test_recovery_keeps_every_row_once(spark, table):
    folder = data_dir("odd")
    for _ in range(2):
        counts = from_tables.recover_rejected_files(spark, folder).where(F.col("table_name") == table).collect()
        held = spark.table("raw.repair").where(F.col("table_name") == table)
        assert counts and all(r.landed_rows == r.recovered_rows + r.held_rows and r.held_rows for r in counts)
        assert held.count() == sum(r.held_rows for r in counts) and held.where("size(failing) = 0").count() == 0
        assert spark.table(f"raw.{table}").count() + held.count() == _landed(spark, folder, table)
