"""Type-2 history of a keyed table with change detection on chosen columns.

A version opens when a key first appears (or returns after leaving), and
closes when one of the checked columns changes (NULL equals NULL) or, with
``close_missing``, when the key is absent from a run. A version keeps the
values of the row that opened it; ``valid_from``/``valid_to`` form the half-
open interval [valid_from, valid_to), with ``valid_to`` NULL while open.

Two ways to build it give the same result:

* ``apply_run`` folds one run into an existing history (a full outer join of
  open versions with the run's rows), as a scheduled job would each night;
* ``history_from_runs`` computes the history of many runs in one pass with
  window functions per key, so a backfill is a single distributed job
  instead of one job per run. Each key has at most one row per run, so the
  window partitions are bounded by the number of runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shoplake.functions.keys import surrogate_key
from shoplake.functions.time import ts_literal
from shoplake.operators.joins import SmallSide, join_small, small_side
from shoplake.operators.versions import VersionLog


def _same(a: str, b: str, columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def version_id(key: str) -> Column:
    """scd_id: MD5 of the key and valid_from as 'yyyy-MM-dd HH:mm:ss', joined by '-'."""
    return surrogate_key(F.col(key), F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss"))


def history_from_runs(current: DataFrame, runs: DataFrame | SmallSide, key: str, check_cols: Sequence[str],
                      value_cols: Sequence[str], close_missing: bool = True) -> DataFrame:
    """History after every run, in one pass.

    current: one row per (run_idx, key) with ``value_cols``; runs: (run_idx, run_time)
    for every run, including runs in which no key appears (one row per run, so a
    small side). run_idx counts 1, 2, ...
    """
    runs_side = runs if isinstance(runs, SmallSide) else small_side(runs)
    w = Window.partitionBy(key).orderBy("run_idx")
    prev_idx = F.lag("run_idx").over(w)
    changed = F.lit(False)
    for c in check_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = prev_idx.isNull() | changed
    if close_missing:
        starts = starts | (prev_idx != F.col("run_idx") - 1)
    flagged = current.withColumn("_start", starts.cast("int"))
    flagged = flagged.withColumn(
        "_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    opening = F.struct("run_idx", "run_time", *value_cols)
    versions = flagged.groupBy(key, "_version").agg(
        F.min_by(opening, F.col("run_idx")).alias("_open"), F.max("run_idx").alias("_last"))
    versions = versions.select(key, "_version", "_last", F.col("_open.run_time").alias("valid_from"),
                               *[F.col(f"_open.{c}").alias(c) for c in value_cols])
    if close_missing:
        next_run = runs_side.df.select((F.col("run_idx") - 1).alias("_last"), F.col("run_time").alias("valid_to"))
        versions = join_small(versions, SmallSide(next_run, runs_side.fits), "_last", "left")
    else:
        versions = versions.withColumn(
            "valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("_version")))
    return versions.select(version_id(key).alias("scd_id"), key, *value_cols, "valid_from", "valid_to")


class HistoryError(ValueError):
    """A run that cannot be applied: an earlier run time, or NULL or repeated keys."""


def apply_run(history: DataFrame | None, current: DataFrame, run_time: str | dt.datetime, key: str,
              check_cols: Sequence[str], value_cols: Sequence[str], close_missing: bool = True) -> DataFrame:
    """Fold one run's rows (one per non-NULL key) into ``history`` at ``run_time``."""
    t = ts_literal(run_time)
    bad_keys = current.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).limit(1).collect()
    if bad_keys:
        raise HistoryError(f"run rows need one row per non-NULL {key}; offending key {bad_keys[0][key]!r}")
    new_rows = current.select(key, *value_cols).withColumn("valid_from", t).withColumn(
        "valid_to", F.lit(None).cast("timestamp_ntz"))
    if history is None:
        return new_rows.select(version_id(key).alias("scd_id"), key, *value_cols, "valid_from", "valid_to")
    latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("m")).collect()[0]["m"]
    if latest is not None and latest > _as_datetime(run_time):
        raise HistoryError(f"run time {run_time} is earlier than existing history ({latest})")
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull()).alias("o")
    cur = new_rows.alias("c")
    j = open_.join(cur, F.col(f"o.{key}") == F.col(f"c.{key}"), "full")
    has_o = F.col(f"o.{key}").isNotNull()
    has_c = F.col(f"c.{key}").isNotNull()
    same = _same("o", "c", check_cols)
    close_at = (F.when(has_c & same, F.lit(None))
                .when(has_c, t)
                .otherwise(t if close_missing else F.lit(None))).cast("timestamp_ntz")
    kept = j.where(has_o).select(
        F.col("o.scd_id"), F.col(f"o.{key}"), *[F.col(f"o.{c}") for c in value_cols],
        F.col("o.valid_from"), close_at.alias("valid_to"))
    opened = j.where(has_c & (~has_o | ~same)).select(
        F.col(f"c.{key}"), *[F.col(f"c.{c}") for c in value_cols], F.col("c.valid_from"), F.col("c.valid_to"))
    opened = opened.select(version_id(key).alias("scd_id"), key, *value_cols, "valid_from", "valid_to")
    return closed.unionByName(kept).unionByName(opened)


def _as_datetime(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


class HistoryStore:
    """A stored history to which each run adds only the versions that it opened or closed.

    A closed version is written again with its end, which replaces the open one when the history
    is read. The log names the folders of each run, so a failed run leaves the history as it was.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.log = spark, VersionLog(spark, path)

    def last_run(self) -> dt.datetime | None:
        entry = self.log.latest()
        return entry["run_time"] if entry else None

    def current(self) -> DataFrame | None:
        """The history after the newest run, or None before the first."""
        entry = self.log.latest()
        if entry is None:
            return None
        rows = self.spark.read.parquet(*entry["folders"])
        ended = rows.where(F.col("valid_to").isNotNull())
        return ended.unionByName(join_small(rows.where(F.col("valid_to").isNull()), ended.select("scd_id"), "scd_id", "left_anti").select(*rows.columns))

    def apply(self, current: DataFrame, run_time: str | dt.datetime, key: str, check_cols: Sequence[str],
              value_cols: Sequence[str], close_missing: bool = True) -> DataFrame:
        """Fold one run into the history; an earlier run time is refused, and repeating a run writes nothing."""
        entry, before = self.log.latest(), self.current()
        if entry and entry["run_time"] > _as_datetime(run_time):
            raise HistoryError(f"run time {run_time} is earlier than the last run ({entry['run_time']})")
        changed = apply_run(before, current, run_time, key, check_cols, value_cols, close_missing)
        if before is not None:
            now = ts_literal(run_time)
            touched = lambda rows: rows.where((F.col("valid_from") == now) | (F.col("valid_to") == now))
            changed = touched(changed).exceptAll(touched(before))
        self._add(changed, run_time, entry)
        return self.current()

    def start(self, history: DataFrame, run_time: str | dt.datetime) -> DataFrame:
        """Begin an empty store with the history of all runs up to ``run_time``."""
        if self.log.latest():
            raise HistoryError("the store already holds a history")
        self._add(history, run_time, None)
        return self.current()

    def _add(self, changed: DataFrame, run_time: str | dt.datetime, entry) -> None:
        changed = changed.cache()
        folders = list(entry["folders"]) if entry else []
        if not folders or not changed.isEmpty():
            folders.append(self.log.new_folder())
            changed.write.parquet(folders[-1])
        changed.unpersist()
        run_time = _as_datetime(run_time)
        if entry is None or (entry["run_time"], list(entry["folders"])) != (run_time, folders):
            self.log.append({"run_time": run_time, "folders": folders}, "run_time timestamp_ntz, folders array<string>", entry)
