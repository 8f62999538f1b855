"""An archive of all landed sales in few, large files, split by the month of the sale.

Landed extracts are many and small, and each holds sales of several months. The archive keeps
their typed rows in one folder per month, so later jobs open few files and only the months they
need. A compaction takes in the files that landed since the last one and rewrites only the
months that they touch; it is checked against its input before it becomes current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from shoplake import schemas
from shoplake.functions.time import month_bucket
from shoplake.operators.joins import join_small, materialize
from shoplake.operators.versions import VersionLog
from shoplake.sources.raw_load import FILE

ROWS_PER_FILE = 1_000_000
ARCHIVE_ROW = T.StructType([*schemas.RAW_SALES.fields, T.StructField("source_file", T.StringType())])

_ENTRY = "months array<struct<sale_month: date, folder: string>>, file_lists array<string>"


class ArchiveError(RuntimeError):
    """A new archive does not hold the rows it was made from."""


class SalesArchive:
    """The archive under ``root``: typed sales with their ``source_file`` and ``sale_month``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.log = spark, VersionLog(spark, root)

    def read(self) -> DataFrame:
        """All archived sales."""
        entry = self.log.latest()
        return self._rows([m["folder"] for m in entry["months"]] if entry else [])

    def _rows(self, folders: list[str]) -> DataFrame:
        rows = (self.spark.read.schema(ARCHIVE_ROW).option("recursiveFileLookup", "true").parquet(*folders) if folders
                else self.spark.createDataFrame([], ARCHIVE_ROW))
        return rows.withColumn("sale_month", month_bucket("sale_date"))

    def report(self) -> DataFrame:
        """Rows, landed files and archive files of each month, read back from the archive."""
        entry = self.log.latest()
        rows = self._rows([m["folder"] for m in entry["months"]] if entry else [])
        name = F.col("_metadata.file_path") if entry and entry["months"] else F.lit("")
        return (rows.groupBy("sale_month", "source_file", name.alias("data_file")).agg(F.count(F.lit(1)).alias("rows"))
                .groupBy("sale_month").agg(F.sum("rows").alias("row_count"), F.count_distinct("source_file").alias("landed_files"),
                                           F.count_distinct("data_file").alias("data_files")))

    def add(self, landed_sales: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Take in all landed files that the archive lacks. ``landed_sales`` are accepted raw sales with their file_path."""
        before = self.log.latest()
        sales = landed_sales.select(*schemas.RAW_SALES.fieldNames(), F.col(FILE).alias("source_file"))
        if before:
            sales = join_small(sales, self.spark.read.parquet(*before["file_lists"]), "source_file", "left_anti")
        new_files = materialize(sales.groupBy("source_file", month_bucket("sale_date").alias("sale_month")).agg(F.count(F.lit(1)).alias("rows")), "new-files")
        # One row per month of sales.
        touched = {row["sale_month"] for row in new_files.select("sale_month").distinct().collect()}
        if not touched:
            return
        folders = {m["sale_month"]: m["folder"] for m in before["months"]} if before else {}
        old = self._rows([folder for month, folder in folders.items() if month in touched])
        rows = sales.withColumn("sale_month", month_bucket("sale_date")).unionByName(old)
        wanted = materialize(_fingerprints(rows), "archive-months")
        target = self.log.new_folder()
        # As many parts as the month needs files. A row's place decides its part, so copies of one row spread.
        parts = wanted.select(F.col("sale_month").alias("_month"), F.ceil(F.col("rows") / rows_per_file).alias("_parts"))
        (rows.join(F.broadcast(parts), F.col("sale_month").eqNullSafe(F.col("_month")))
         .withColumn("_part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), "_parts"))
         .repartition("sale_month", "_part").drop("_month", "_parts", "_part")
         .write.partitionBy("sale_month").parquet(f"{target}/sales"))
        name = lambda month: f"{target}/sales/sale_month={month or '__HIVE_DEFAULT_PARTITION__'}"
        written = {month: name(month) for month in touched}
        if not _fingerprints(self._rows(list(written.values()))).exceptAll(wanted).isEmpty():
            raise ArchiveError(f"the archive written to {target} differs from the landed sales")
        new_files.select("source_file").distinct().write.parquet(f"{target}/files")
        self.log.append({"months": sorted((folders | written).items(), key=lambda m: str(m[0])),
                         "file_lists": [*(before["file_lists"] if before else []), f"{target}/files"]}, _ENTRY, before)


def _fingerprints(rows: DataFrame) -> DataFrame:
    """Number of rows per month and a sum over their hashes, which any changed, lost or repeated row alters."""
    row_hash = F.xxhash64(*ARCHIVE_ROW.fieldNames()).cast("decimal(38,0)")
    return rows.groupBy("sale_month").agg(F.count(F.lit(1)).alias("rows"), F.sum(row_hash).alias("hashes"))
