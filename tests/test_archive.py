"""The sales archive holds each landed row once, however often and in whatever steps it is compacted."""

import pytest
from pyspark.sql import functions as F

from shoplake.plans import archive, from_tables
from shoplake.plans.models import SalesModels
from shoplake.sources.tables import read_table
from tests.helpers import data_dir, diff, duckdb_rows
from shoplake.plans.reference_sql import reference_sql


def test_compacting_in_steps_equals_compacting_at_once(spark, tmp_path):
    folder = data_dir("odd")
    load = SalesModels.from_tables(spark, folder).raw_sales_load
    store = archive.SalesArchive(spark, f"{tmp_path}/steps")
    assert store.read().count() == store.report().count() == 0
    landed = load.traced_rows
    for until in ("2025-04-01", "2025-12-01", "2025-12-01", "2027-01-01"):
        store.add(landed.where(F.col("extracted_at") < until), rows_per_file=100)
    assert not diff(store.read().drop("source_file", "sale_month").collect(), load.rows.collect())
    assert store.log.latest()["entry"] == 3  # the repeated step wrote nothing
    assert all(r.data_files <= -(-r.row_count // 100) for r in store.report().collect())
    for _ in range(2):
        got = from_tables.compact_landing(spark, folder, f"{tmp_path}/once").collect()
        assert not diff(got, duckdb_rows(folder, reference_sql("compact_landing")))
    assert not diff(store.read().collect(), archive.SalesArchive(spark, f"{tmp_path}/once").read().collect())


def test_a_wrong_archive_does_not_replace_the_old_one(spark, tmp_path, monkeypatch):
    landed = SalesModels.from_tables(spark, data_dir("odd")).raw_sales_load.traced_rows
    store = archive.SalesArchive(spark, str(tmp_path))
    store.add(landed.where("extracted_at < '2025-12-01'"))
    before = store.read().count()
    read = store._rows
    monkeypatch.setattr(store, "_rows", lambda folders: read(folders).limit(5))
    with pytest.raises(archive.ArchiveError):
        store.add(landed)
    assert archive.SalesArchive(spark, str(tmp_path)).read().count() == before
