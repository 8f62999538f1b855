"""Freshness limits at their exact boundaries, and the build gate that stops on an error."""

import datetime as dt

import pytest

from shoplake.operators import quality
from shoplake.plans import jobs
from shoplake.plans.models import SalesModels
from tests.helpers import data_dir

AS_OF = dt.datetime(2026, 7, 15)


def _source(spark, times):
    return spark.createDataFrame([(t,) for t in times], "updated_at timestamp_ntz")


@pytest.mark.parametrize("age, status", [
    (dt.timedelta(days=30), "pass"),
    (dt.timedelta(days=30, seconds=1), "warn"),
    (dt.timedelta(days=90), "warn"),
    (dt.timedelta(days=90, seconds=1), "error"),
    (-dt.timedelta(days=2), "pass"),
])
def test_limits(spark, age, status):
    df = _source(spark, [AS_OF - age, AS_OF - age - dt.timedelta(days=400), None])
    row = quality.source_freshness([("s", df)], as_of=AS_OF).collect()[0]
    assert row.status == status
    assert row.age_seconds == int(age.total_seconds())


def test_empty_or_all_null_is_error(spark):
    empty = _source(spark, [])
    nulls = _source(spark, [None, None])
    rows = quality.source_freshness([("empty", empty), ("nulls", nulls)], as_of=AS_OF).collect()
    assert [(r.max_loaded_at, r.age_seconds, r.status) for r in rows] == [(None, None, "error")] * 2
    with pytest.raises(quality.FreshnessError):
        quality.require_fresh(quality.source_freshness([("empty", empty)], as_of=AS_OF))


def test_build_stops_before_publishing_when_stale(spark, tmp_path):
    m = SalesModels.from_tables(spark, data_dir("sf0.001"))
    with pytest.raises(quality.FreshnessError):
        jobs.build_marts(spark, m.raw_products, m.raw_sales, str(tmp_path), as_of="2030-01-01 00:00:00")
    assert not (tmp_path / "staging.db").exists()
    report = jobs.build_marts(spark, m.raw_products, m.raw_sales, str(tmp_path), bypass_tests=True)
    assert report.count() == 0
    assert spark.table("analytics.fct_sales").count() == m.fct_sales.count()
