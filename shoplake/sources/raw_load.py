"""Typed raw loads from landed extracts, rejecting whole files with bad values.

A landed extract is identified by its file path (``source_file`` in the feed
tables, ``_metadata.file_path`` when reading real files). Loading is two
passes over the rows:

1. validate: conform every row and aggregate, per file, its row count and
   number of invalid values. The aggregation combines map-side, so a file
   holding a third of all rows is still summed in parallel. The per-file
   status (one row per file) is written to the checkpoint folder;
2. load: keep the rows whose file has no invalid value, with an anti join
   against the rejected files (broadcast after a size check).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from shoplake import schemas
from shoplake.functions.time import ts_literal
from shoplake.operators.joins import DEFAULT_BROADCAST_ROWS, SmallSide, join_small, materialize_counted
from shoplake.sources.conform import bad_value_count, conform_columns
from shoplake.sources.tables import find_column

DEFAULT_AS_OF = "2026-07-15 00:00:00"
FILE = "file_path"


@dataclass
class RawLoad:
    """Outcome of a raw load.

    rows: accepted rows in the target layout, duplicates kept.
    files: one row per landed file seen in the rows: file_path, rows, bad_values, status, extracted_at.
    rejected_rows: the rows of rejected files, conformed, with their file_path, the names of the
        columns whose value is invalid (failing) and all values as they landed (landed).
    traced_rows: accepted rows with their file_path and any requested feed columns.
    """

    rows: DataFrame
    files: DataFrame
    rejected_rows: DataFrame
    traced_rows: DataFrame


def validate_feed(feed: DataFrame, target: T.StructType, fill: dict[str, Column],
                  file_col: str = "source_file", keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    """Conformed values plus ``file_path``, ``_bad`` (invalid values in the row), one
    ``_ok_<column>`` flag per target column, the ``keep`` feed columns and ``landed``, every
    landed value as text by column name (computed only where it is used)."""
    cols = conform_columns(feed, target, fill)
    src_file = find_column(feed, file_col)
    values = [c for c in feed.columns if c.lower() not in (file_col.lower(), "extracted_at")]
    out = feed.select(
        *[c.value.alias(c.name) for c in cols],
        *[c.valid.alias(f"_ok_{c.name}") for c in cols],
        F.col(src_file).alias(FILE),
        bad_value_count(cols).alias("_bad"),
        *[F.col(find_column(feed, k)).alias(k) for k in keep],
        F.map_from_arrays(F.array(*[F.lit(c) for c in values]), F.array(*[F.col(f"`{c}`").cast("string") for c in values])).alias("landed"),
    )
    return out, [c.name for c in cols]


def file_status(validated: DataFrame, expected_rows: DataFrame | None = None,
                content_cols: list[str] | None = None) -> DataFrame:
    """Per landed file: rows read, invalid values, whether it was read only in part, and status.

    ``expected_rows`` (file_path, footer_rows) gives the row count each file's
    footer promises; a file that yields fewer rows was cut short by an unreadable
    part and is rejected whole, like a file with an invalid value. The rows are
    then counted together with a fingerprint of ``content_cols`` (XOR of row
    hashes), so the count comes from reading every loaded column: a count over
    pruned columns would miss a damaged column that the load later reads.
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.sum("_bad").cast("bigint").alias("bad_values")]
    if "extracted_at" in validated.columns:
        aggs.append(F.min("extracted_at").alias("extracted_at"))
    if expected_rows is not None and content_cols:
        aggs.append(F.bit_xor(F.xxhash64(*content_cols)).alias("fingerprint"))
    per_file = validated.groupBy(FILE).agg(*aggs)
    if expected_rows is None:
        per_file = per_file.withColumn("incomplete", F.lit(False))
    else:
        kept = [c for c in per_file.columns if c != FILE]
        per_file = join_small(per_file, expected_rows.select(FILE, "footer_rows"), FILE, "left").select(
            FILE, *kept, "footer_rows",
            F.coalesce(F.col("rows") < F.col("footer_rows"), F.lit(False)).alias("incomplete"))
    rejected = (F.col("bad_values") > 0) | F.col("incomplete")
    return per_file.withColumn("status", F.when(rejected, "rejected").otherwise("loaded"))


def load_raw(feeds: list[DataFrame], target: T.StructType, load_time_col: str,
             as_of: str | dt.datetime = DEFAULT_AS_OF, file_col: str = "source_file",
             keep: tuple[str, ...] = ("extracted_at",), expected_rows: DataFrame | None = None) -> RawLoad:
    """Conform every feed to ``target`` by name and drop files with any invalid value.

    With ``expected_rows`` (footer row counts per file) files read only in part are
    dropped as well.
    """
    fill = {load_time_col: ts_literal(as_of)}
    parts = [validate_feed(f, target, fill, file_col, keep) for f in feeds]
    names = parts[0][1]
    validated = parts[0][0]
    for p, _ in parts[1:]:
        validated = validated.unionByName(p)
    files, counts = materialize_counted(file_status(validated, expected_rows, names), "file-status",
                                        rejected=F.count_if(F.col("status") == "rejected"))
    rejected = SmallSide(files.where(F.col("status") == "rejected").select(FILE),
                         counts["rejected"] <= DEFAULT_BROADCAST_ROWS)
    traced = join_small(validated, rejected, FILE, "left_anti").select(*names, FILE, *keep)
    failing = F.array_compact(F.array(*[F.when(~F.col(f"_ok_{n}"), n) for n in names]))
    rejected_rows = join_small(validated, rejected, FILE, "left_semi").select(*names, FILE, failing.alias("failing"), "landed")
    return RawLoad(rows=traced.select(*names), files=files, rejected_rows=rejected_rows,
                   traced_rows=traced)


def load_raw_products(product_feed: DataFrame | list[DataFrame], as_of: str | dt.datetime = DEFAULT_AS_OF,
                      expected_rows: DataFrame | None = None) -> RawLoad:
    """Typed raw products: price rounded half up to decimal(10,2), ingestion_ts = as_of."""
    feeds = [product_feed] if isinstance(product_feed, DataFrame) else product_feed
    return load_raw(feeds, schemas.RAW_PRODUCTS, schemas.RAW_PRODUCTS_LOAD_TIME, as_of,
                    expected_rows=expected_rows)


def load_raw_sales(sale_feeds: list[DataFrame], as_of: str | dt.datetime = DEFAULT_AS_OF,
                   expected_rows: DataFrame | None = None) -> RawLoad:
    """Typed raw sales from any mix of typed and text exports, dbt_updated_at = as_of."""
    return load_raw(sale_feeds, schemas.RAW_SALES, schemas.RAW_SALES_LOAD_TIME, as_of,
                    expected_rows=expected_rows)


def cast_failures(feeds: dict[str, list[DataFrame]], as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Failing values per (table, file, target column); NULL never fails.

    ``feeds`` maps a raw table name (raw_products, raw_sales) to its landed feeds.
    """
    targets = {"raw_products": (schemas.RAW_PRODUCTS, schemas.RAW_PRODUCTS_LOAD_TIME),
               "raw_sales": (schemas.RAW_SALES, schemas.RAW_SALES_LOAD_TIME)}
    out = None
    for table, table_feeds in feeds.items():
        target, load_col = targets[table]
        for feed in table_feeds:
            validated, names = validate_feed(feed, target, {load_col: ts_literal(as_of)})
            per_file = validated.groupBy(FILE).agg(
                *[F.count_if(~F.col(f"_ok_{n}")).alias(n) for n in names]
            )
            pairs = ", ".join(f"'{n}', `{n}`" for n in names)
            long = per_file.select(
                F.lit(table).alias("table_name"),
                F.col(FILE),
                F.expr(f"stack({len(names)}, {pairs}) as (column_name, failures)"),
            )
            out = long if out is None else out.unionByName(long)
    return out.where(F.col("failures") > 0).withColumn("failures", F.col("failures").cast("bigint"))


def folder_date(path: Column | str) -> Column:
    """The yyyy-MM-dd folder (third path segment) of a landed path, as a date."""
    p = F.col(path) if isinstance(path, str) else path
    seg = F.split(p, "/").getItem(2)
    return F.when(seg.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), seg.try_cast("date"))
