"""Product history (type 2) over the landed product extracts, and reads of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from shoplake.functions.money import line_revenue
from shoplake.functions.time import ts_literal
from shoplake.operators.dedup import asc_nulls_first, keep_first
from shoplake.operators.history import HistoryStore, history_from_runs
from shoplake.operators.joins import SmallSide, small_side
from shoplake.operators.ordinal import global_ordinal
from shoplake.plans.staging import PRODUCT_TIE_ORDER, stage_product_rows
from shoplake.sources.raw_load import FILE

HISTORY_KEY = "product_id"
# Columns whose change closes a product version.
HISTORY_CHECK_COLS = ("product_name", "price")
HISTORY_VALUE_COLS = ("product_name", "product_description", "price", "category", "last_updated")


def product_runs(traced_products: DataFrame) -> DataFrame:
    """One run per accepted extract file, numbered 1, 2, ... in ascending extract time."""
    files = traced_products.select(F.col(FILE).alias("_file"), F.col("extracted_at").alias("run_time")).distinct()
    return global_ordinal(files, ["run_time", "_file"], "run_idx")


def current_products(extract_rows: DataFrame, as_of: str | dt.datetime = "2026-07-15 00:00:00") -> DataFrame:
    """Each extract's products staged and reduced to one row per non-NULL product id.

    The surviving row has the greatest updated_at (NULL oldest), then the staging
    tie order. ``extract_rows`` are accepted raw product rows with their file_path.
    """
    order = [F.col("updated_at").desc_nulls_last(), *asc_nulls_first(*PRODUCT_TIE_ORDER)]
    newest = keep_first(extract_rows.where(F.col("id").isNotNull()), [FILE, "id"], order)
    return stage_product_rows(newest, as_of, carry=(FILE,))


def update_product_history(store: HistoryStore, extract_rows: DataFrame, run_time: str | dt.datetime,
                           close_missing: bool = True) -> DataFrame:
    """Fold one accepted product extract into the stored history at ``run_time``.

    The nightly counterpart of ``product_history``: what changed is written first and becomes
    part of the history only after that succeeds; an earlier run time is rejected and repeating
    a run changes nothing.
    """
    current = current_products(extract_rows).select(HISTORY_KEY, *HISTORY_VALUE_COLS)
    return store.apply(current, run_time, HISTORY_KEY, HISTORY_CHECK_COLS, HISTORY_VALUE_COLS, close_missing)


def take_in_extracts(store: HistoryStore, traced_products: DataFrame) -> DataFrame:
    """Bring the stored history up to date with all accepted extracts later than its last run.

    A new store is filled in one pass over all extracts; later ones are folded in one by one.
    """
    last = store.last_run()
    if last is None:
        newest = traced_products.agg(F.max("extracted_at")).first()[0]
        return store.start(product_history(traced_products), newest or dt.datetime.min.replace(year=1970))
    landed = traced_products.where(F.col("extracted_at") > ts_literal(last))
    for run in landed.select(FILE, "extracted_at").distinct().orderBy("extracted_at", FILE).collect():
        update_product_history(store, landed.where(F.col(FILE) == run[FILE]), run["extracted_at"])
    return store.current()


def product_history(traced_products: DataFrame, as_of: str | dt.datetime = "2026-07-15 00:00:00",
                    close_missing: bool = True) -> DataFrame:
    """Type-2 product history after every accepted extract, built in one pass."""
    staged = current_products(traced_products, as_of)
    runs = small_side(product_runs(traced_products))
    current = staged.join(runs.for_join(), staged[FILE] == runs.df["_file"], "inner")
    current = current.select(HISTORY_KEY, *HISTORY_VALUE_COLS, "run_idx", "run_time")
    return history_from_runs(current, SmallSide(runs.df.select("run_idx", "run_time"), runs.fits), HISTORY_KEY,
                             HISTORY_CHECK_COLS, HISTORY_VALUE_COLS, close_missing)


def products_as_of(history: DataFrame, point_in_time: str | dt.datetime = "2026-01-15 00:00:00") -> DataFrame:
    """The catalogue as it stood at ``point_in_time``: versions with valid_from <= t < valid_to."""
    t = ts_literal(point_in_time)
    live = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return history.where(live).select("product_id", "product_name", "price", "category", "valid_from")


def sales_at_historical_price(stg_sales: DataFrame, history: DataFrame | SmallSide) -> DataFrame:
    """Each staged sale priced at the product version valid when it was sold (or NULL).

    ``history`` is small (one row per product version); pass a ``SmallSide`` when its
    size is already known, otherwise it is written and counted first.
    """
    side = history if isinstance(history, SmallSide) else small_side(history)
    fits = side.fits
    versions = side.df.select(F.col("product_id").alias("_pid"), "valid_from", "valid_to",
                              F.col("price").alias("_price"))
    s = stg_sales.select("order_id", "product_id", "dt_ordered", "quantity")
    cond = ((s["product_id"] == versions["_pid"])
            & (versions["valid_from"] <= s["dt_ordered"])
            & (versions["valid_to"].isNull() | (s["dt_ordered"] < versions["valid_to"])))
    joined = s.join(F.broadcast(versions) if fits else versions, cond, "left")
    return joined.select("order_id", "product_id", "dt_ordered", "quantity", F.col("_price").alias("price"),
                         line_revenue("quantity", "_price").alias("revenue"))
