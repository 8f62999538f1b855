"""Named input tables stored as one Parquet dataset each under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def find_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` whose name equals ``name`` ignoring case, if any."""
    wanted = name.lower()
    for c in df.columns:
        if c.lower() == wanted:
            return c
    return None
