"""Type-2 history: the one-pass build equals a run-by-run simulation and the incremental fold."""

from collections import defaultdict
import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators.history import HistoryError, HistoryStore, apply_run
from shoplake.plans.history import HISTORY_CHECK_COLS, HISTORY_VALUE_COLS, products_as_of
from shoplake.plans.models import SalesModels
from tests.helpers import data_dir, diff
from tests.history_reference import build_history, current_rows

COLS = ["scd_id", "product_id", "product_name", "product_description", "price", "category",
        "last_updated", "valid_from", "valid_to"]


def _runs(models):
    traced = [r.asDict() for r in models.raw_products_load.traced_rows.collect()]
    by_file, times = defaultdict(list), {}
    for r in traced:
        by_file[r["file_path"]].append(r)
        times[r["file_path"]] = r["extracted_at"]
    return [(times[f], current_rows(by_file[f])) for f in sorted(by_file, key=lambda f: (times[f], f))]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("close_missing", [True, False])
def test_history_matches_run_by_run(spark, scale, close_missing):
    m = SalesModels.from_tables(spark, data_dir(scale))
    ref = [tuple(v[c] for c in COLS) for v in build_history(_runs(m), close_missing)]
    got = (m.product_history if close_missing else m.product_history_no_deletes).select(*COLS).collect()
    assert not diff(got, ref)


def _current(spark, rows):
    from decimal import Decimal
    rows = [(a, b, c, None if d is None else Decimal(d), e, f) for a, b, c, d, e, f in rows]
    return spark.createDataFrame(
        rows, "product_id long, product_name string, product_description string, price decimal(10,2), "
              "category string, last_updated timestamp_ntz")


def test_incremental_fold_scenario(spark, tmp_path):
    t1, t2, t3 = (dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1))
    run1 = [(1, "A", None, 10, "x", None), (2, "B", None, None, "x", None), (3, "C", None, 30, "x", None)]
    run2 = [(1, "A", None, 10, "y", None), (2, "B", None, 20, "x", None), (4, "D", None, 40, "x", None)]
    run3 = run2 + [(3, "C", None, 30, "x", None)]
    store = HistoryStore(spark, str(tmp_path / "history"))
    args = ("product_id", HISTORY_CHECK_COLS, HISTORY_VALUE_COLS)
    h = store.apply(_current(spark, run1), t1, *args)
    assert (h.count(), h.where("valid_to IS NULL").count()) == (3, 3)
    h = store.apply(_current(spark, run2), t2, *args)
    assert (h.count(), h.where("valid_to IS NULL").count()) == (5, 3)
    h = store.apply(_current(spark, run3), t3, *args)
    assert (h.count(), h.where("valid_to IS NULL").count()) == (6, 4)
    again = store.apply(_current(spark, run3), t3, *args)
    assert not diff(again.collect(), h.collect())
    with pytest.raises(HistoryError):
        apply_run(store.current(), _current(spark, run1), t1, *args)
    with pytest.raises(HistoryError):
        apply_run(None, _current(spark, run1 + run1[:1]), t1, *args)
    asof = products_as_of(store.current(), t2)
    assert sorted(r.product_id for r in asof.collect()) == [1, 2, 4]


def test_intervals_never_overlap(spark):
    h = SalesModels.from_tables(spark, data_dir("sf0.01")).product_history
    a, b = h.alias("a"), h.alias("b")
    overlap = a.join(b, (F.col("a.product_id") == F.col("b.product_id"))
                     & (F.col("a.scd_id") != F.col("b.scd_id"))
                     & (F.col("a.valid_from") < F.coalesce(F.col("b.valid_to"), F.lit(dt.datetime(9999, 1, 1))))
                     & (F.col("b.valid_from") < F.coalesce(F.col("a.valid_to"), F.lit(dt.datetime(9999, 1, 1)))))
    assert overlap.count() == 0


def test_nightly_fold_equals_one_pass(spark, tmp_path):
    """Folding each accepted extract in turn gives the one-pass history; a repeat is a no-op."""
    from shoplake.plans.history import update_product_history
    m = SalesModels.from_tables(spark, data_dir("odd"))
    traced = m.raw_products_load.traced_rows
    runs = traced.select("file_path", "extracted_at").distinct().orderBy("extracted_at", "file_path").collect()
    store = HistoryStore(spark, str(tmp_path / "history"))
    for run in runs:
        rows = traced.where(F.col("file_path") == run.file_path)
        latest = update_product_history(store, rows, run.extracted_at)
    assert not diff(latest.select(*COLS).collect(), m.product_history.select(*COLS).collect())
    last = runs[-1]
    again = update_product_history(store, traced.where(F.col("file_path") == last.file_path), last.extracted_at)
    assert not diff(again.collect(), latest.collect())


def test_store_takes_in_only_new_extracts(spark, tmp_path):
    from shoplake.plans.history import take_in_extracts
    m = SalesModels.from_tables(spark, data_dir("odd"))
    traced = m.raw_products_load.traced_rows
    store = HistoryStore(spark, str(tmp_path / "history"))
    take_in_extracts(store, traced.where("extracted_at < '2026-03-15'"))
    assert store.log.latest()["entry"] == 1
    got = take_in_extracts(store, traced)
    assert not diff(got.select(*COLS).collect(), m.product_history.select(*COLS).collect())
    entry = store.log.latest()
    written = [spark.read.parquet(f).count() for f in entry["folders"]]
    assert len(written) > 1 and max(written[1:]) < got.count() / 2
    take_in_extracts(store, traced)
    assert store.log.latest() == entry
    with pytest.raises(HistoryError):
        store.apply(_current(spark, []), dt.datetime(2025, 1, 1), "product_id", HISTORY_CHECK_COLS, HISTORY_VALUE_COLS)
