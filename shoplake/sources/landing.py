"""The landing area: which listed objects a raw load reads, and which it skips."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplake.operators.joins import join_small
from shoplake.sources.raw_load import FILE, RawLoad, folder_date

# Table prefixes inside the landing area, one per raw table.
TABLE_PREFIXES = {"raw_products": "raw/raw_products/", "raw_sales": "raw/raw_sales/"}


def matched_files(listing: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Listed objects a raw load reads, under a table prefix and in any date folder.

    A listing tells which they are in its column ``loadable``, or else by names that end in ``.parquet``.
    """
    p = F.col(path_col)
    under_prefix = None
    for prefix in TABLE_PREFIXES.values():
        cond = p.startswith(prefix)
        under_prefix = cond if under_prefix is None else under_prefix | cond
    wanted = F.col("loadable") if "loadable" in listing.columns else p.endswith(".parquet")
    return listing.where(under_prefix & wanted).select(
        F.split(p, "/").getItem(1).alias("table_name"),
        folder_date(p).alias("batch_date"),
        p.alias(FILE),
    ).distinct()


def feed_file_rows(feeds: list[DataFrame], file_col: str = "source_file", footers: DataFrame | None = None) -> DataFrame:
    """Row count per landed file across feeds (aggregated map-side).

    If the feeds hold every file of a real landing folder, pass its listing as ``footers``:
    the Parquet footers listed there tell the counts, and no row is read.
    """
    if footers is not None:
        readable = footers.where(F.col("loadable") & F.col("footer_rows").isNotNull())
        return readable.groupBy(FILE).agg(F.sum("footer_rows").alias("rows"))
    out = None
    for feed in feeds:
        col = next(c for c in feed.columns if c.lower() == file_col)
        part = feed.select(F.col(col).alias(FILE))
        out = part if out is None else out.unionByName(part)
    return out.groupBy(FILE).agg(F.count(F.lit(1)).alias("rows"))


def stage_scan(listing: DataFrame, feeds: list[DataFrame], whole_folder: bool = False) -> DataFrame:
    """One row per matched landed file with the number of feed rows it holds (0 if none).

    ``whole_folder`` says that the feeds hold every file of a ``listing`` with footers, which then tells the rows.
    """
    counts = feed_file_rows(feeds, footers=listing if whole_folder else None)
    return (
        join_small(matched_files(listing), counts, FILE, "left")
        .select("table_name", "batch_date", FILE, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    )


def skipped_files(scan: DataFrame, loads: list[RawLoad]) -> DataFrame:
    """Matched files a load skips: bad_value (an invalid value), incomplete (read only in
    part) or no_rows (nothing readable)."""
    status = None
    for load in loads:
        part = load.files.select(FILE, F.col("bad_values"), F.col("incomplete"))
        status = part if status is None else status.unionByName(part)
    joined = join_small(scan, status, FILE, "left")
    bad = F.coalesce(F.col("bad_values"), F.lit(0))
    reason = (F.when(bad > 0, "bad_value").when(F.coalesce(F.col("incomplete"), F.lit(False)), "incomplete")
              .when(F.col("rows") == 0, "no_rows"))
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("table_name", FILE, "reason", bad.cast("bigint").alias("bad_values"),
                F.col("rows").cast("bigint").alias("rows_skipped"))
    )


def load_report(scan: DataFrame, loads: list[RawLoad]) -> DataFrame:
    """Per matched file: its rows as landed, and loaded with their count, or skipped with 0 rows."""
    status = None
    for load in loads:
        part = load.files.select(FILE, "status")
        status = part if status is None else status.unionByName(part)
    joined = join_small(scan, status, FILE, "left")
    loaded = (F.col("status") == "loaded") & (F.col("rows") > 0)
    return joined.select(
        "table_name", FILE,
        F.when(loaded, "loaded").otherwise("skipped").alias("status"),
        F.when(loaded, F.col("rows")).otherwise(0).cast("bigint").alias("rows_loaded"), F.col("rows").alias("landed_rows"),
    )
