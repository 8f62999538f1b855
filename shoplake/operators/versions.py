"""A log that names the folders of each version of a dataset, so that a new version appears at once.

Data is first written in full to folders of its own. An entry of the log then makes it current;
readers see the entry before or the new one, and a failed run leaves the dataset as it was.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, functions as F


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet files under ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class VersionLog:
    """Numbered entries under ``root/_log``, one small row each. One writer at a time may add entries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def entries(self) -> DataFrame | None:
        return read_if_there(self.spark, f"{self.root}/_log")

    def latest(self) -> Row | None:
        """The newest entry, with its number ``entry``."""
        found = self.entries()
        return found.orderBy(F.desc("entry")).first() if found is not None else None

    def new_folder(self) -> str:
        """A folder that no version uses yet."""
        return f"{self.root}/data-{uuid.uuid4().hex[:12]}"

    def append(self, values: dict, schema: str, after: Row | None) -> None:
        """Add the entry that follows ``after``; fails if another writer was faster."""
        number = after["entry"] + 1 if after else 1
        self.spark.createDataFrame([Row(**values)], schema).coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_log/entry={number}")
