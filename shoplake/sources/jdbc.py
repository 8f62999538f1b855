"""Operational database tables over JDBC.

``replace_table`` drops and recreates a table from a DataFrame, inserting in
batches. ``read_ranges`` reads a whole table in parallel: the id column is split
into ranges between its current minimum and maximum, with the first and last
ranges left open and a separate range for NULL ids, so rows outside the bounds
or without an id are neither lost nor read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_ROWS = 10_000


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                  batch_rows: int = DEFAULT_BATCH_ROWS, max_connections: int | None = None) -> None:
    """Drop and recreate ``table`` from ``df``, inserting ``batch_rows`` rows per batch."""
    out = df.coalesce(max_connections) if max_connections else df
    (out.write.mode("overwrite")
     .option("truncate", "false")
     .option("batchsize", str(batch_rows))
     .jdbc(url, table, properties=properties or {}))


def id_range_predicates(column: str, low: int | None, high: int | None, ranges: int) -> list[str]:
    """WHERE clauses that split ``column`` into ``ranges`` disjoint ranges covering every row.

    The first range has no lower bound and the last no upper bound; NULL ids get
    their own clause.
    """
    if low is None or high is None:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    ranges = max(1, ranges)
    step = max(1, (high - low + 1) // ranges)
    cuts = [low + step * i for i in range(1, ranges) if low + step * i <= high]
    clauses = []
    lower = None
    for cut in cuts:
        clauses.append(f"{column} < {cut}" if lower is None else f"{column} >= {lower} AND {column} < {cut}")
        lower = cut
    clauses.append(f"{column} IS NOT NULL" if lower is None else f"{column} >= {lower}")
    clauses.append(f"{column} IS NULL")
    return clauses


def read_ranges(spark: SparkSession, url: str, table: str, column: str, ranges: int,
                properties: dict | None = None, fetch_rows: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Every row and column of ``table``, read in parallel ranges of ``column``."""
    props = {"fetchsize": str(fetch_rows), **(properties or {})}
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).collect()[0].asDict()
    # Databases may return the aliases upper-cased.
    bounds = {k.lower(): v for k, v in bounds.items()}
    predicates = id_range_predicates(column, bounds["lo"], bounds["hi"], ranges)
    return (spark.read.option("preferTimestampNTZ", "true")
            .jdbc(url, table, predicates=predicates, properties=props))
