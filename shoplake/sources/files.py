"""Opening single files from tasks, on local disks and in the stores that Arrow knows."""

from __future__ import annotations

import re
from contextlib import contextmanager

import pyarrow.fs as pafs
from pyspark.sql import SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def literal_path(path: str) -> str:
    """A path for Spark's readers, which would take some characters of a name for patterns."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


@contextmanager
def few_listing_tasks(spark: SparkSession):
    """List the folders of reads within in a few tasks per core.

    Spark otherwise starts a task for each of up to 10,000 folders, which takes far longer than listing it.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def open_file(path: str, stream: bool = False):
    """Open a file by the path that Spark lists for it: for reading anywhere, or as a stream."""
    if path.startswith("file:"):
        store, name = pafs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    else:
        store, name = pafs.FileSystem.from_uri(path)
    return store.open_input_stream(name, compression=None, buffer_size=1 << 20) if stream else store.open_input_file(name)
