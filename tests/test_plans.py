"""Plan checks: no Python in the hot path, no cartesian products, partial top-1 before shuffles."""

import datetime as dt

import pytest

from shoplake.plans import analysis, from_tables
from tests.helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fct_revenue", "monthly_revenue", "sales_by_category", "dedup_sales",
                                  "check_relationships", "sales_at_historical_price", "csv_scan",
                                  "duplicate_landings", "metric_grand_totals", "revenue_vs_recorded_amount",
                                  "mom_growth", "category_mom_growth", "check_category_values",
                                  "skip_bad_files", "data_test_report", "null_counts"])
def test_no_python_or_cartesian(spark, name):
    plan = _plan(getattr(from_tables, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_first_row_per_key_is_limited_before_shuffle(spark):
    plan = _plan(from_tables.dedup_sales(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark):
    df = from_tables.duplicate_landings(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "unit_price" not in plan and "description" not in plan


def test_tasks_that_look_for_repeated_sales_hold_few_rows_each(spark, monkeypatch):
    monkeypatch.setattr(analysis, "ROWS_PER_TASK", 10)
    rows = [(i % 40, f"file {i // 40 if i % 40 < 3 else 0}", dt.datetime(2026, 1, 1 + i // 40)) for i in range(120)] + [(None, "file 9", dt.datetime(2026, 1, 1))]
    found = analysis.duplicate_landings(spark.createDataFrame(rows, "sales_id long, file_path string, extracted_at timestamp_ntz"))
    assert "hashpartitioning(sales_id#" in _plan(found) and ", 13), REPARTITION_BY_NUM" in _plan(found)
    assert sorted(found.collect()) == [(i, 3, 3, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 3)) for i in range(3)]
