"""Past runs counted in one pass equal runs replayed one by one."""

import pytest

from shoplake.operators.joins import materialize
from shoplake.plans import backfill, from_tables
from shoplake.plans.models import SalesModels
from shoplake.plans.reference_sql import reference_sql
from tests.helpers import data_dir, diff, duckdb_rows


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_matches_runs_replayed_one_by_one(spark, scale):
    folder = data_dir(scale)
    got = from_tables.backfill_runs(spark, folder).collect()
    assert {r.status for r in got} >= {"fail"}
    assert not diff(got, duckdb_rows(folder, reference_sql("backfill_runs")))


def test_later_files_do_not_change_earlier_runs(spark):
    m = SalesModels.from_tables(spark, data_dir("odd"))
    runs = lambda models: {r.run_time: r for r in backfill.backfill_runs(models.raw_products_load, models.raw_sales_load).collect()}
    early = lambda feed: materialize(feed.where("extracted_at < '2025-10-01'"))
    before = runs(SalesModels(early(m.product_feed), [early(f) for f in m.sale_feeds]))
    after = runs(m)
    assert len(before) < len(after) and all(after[t] == row for t, row in before.items())


def test_a_past_run_agrees_with_a_real_build(spark):
    folder = data_dir("odd")
    last = max(from_tables.backfill_runs(spark, folder).collect(), key=lambda r: r.run_time)
    tests = from_tables.build_marts(spark, folder).collect()
    assert len(tests) == len(backfill.TESTS) == 15
    assert (last.failed_tests, last.failures) == (sum(t.failures > 0 for t in tests), sum(t.failures for t in tests))
