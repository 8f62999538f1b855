"""Reading a real landing folder: every batch under a table's prefix, whatever it is called.

Landed extracts sit under ``<root>/raw/<table>/<yyyy-MM-dd>/``. A batch is one Parquet file
there, or a folder whose files are its parts; its path relative to the root (the form
``source_file`` takes in the feed tables) names it. What a file holds is told by the schema in
its footer, never by its name, so renaming a batch or splitting it into more files changes
nothing. Tasks read the footers; files of one schema are then read together with that schema
(a cast at read time would turn whole files into empty results). Unreadable files are skipped by
``ignoreCorruptFiles`` and surface in the load report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from shoplake import schemas
from shoplake.sources.files import literal_path

# A landed path relative to the root: raw/<table>/<date>/<name>.
LANDED_PATH = r"(raw/[^/]+/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+)"
# Extract stamp in a landed file name, such as raw_sales_20260715_000000.parquet.
NAME_STAMP = r"_([0-9]{8}_[0-9]{6})(_[a-z]+)?\.parquet"

# The older text export as streams read it, which need a schema before the first file:
# every value as text, upper-case names, an extra CHANNEL.
SALE_TEXT_FILE = T.StructType([T.StructField(c, T.StringType()) for c in (
    "SALE_DATE", "SALES_ID", "CUST_ID", "PRODUCT_ID", "QTY", "UNIT_PRICE", "UPDATED_AT", "CHANNEL")])

_EMPTY_FEEDS = {"raw_products": schemas.PRODUCT_FILE, "raw_sales": schemas.SALE_FILE}


def landed_path(physical: Column) -> Column:
    """The landed path relative to the root (a batch folder counts as one file)."""
    return F.regexp_extract(physical, LANDED_PATH, 1)


def row_path(metadata_path: Column) -> Column:
    """A row's ``_metadata.file_path`` as listings write it: without percent-encoding."""
    return F.url_decode(F.replace(metadata_path, F.lit("+"), F.lit("%2B")))


def extract_time(path: Column) -> Column:
    """Extract time from the stamp in the batch's name, else the start of its folder's date."""
    stamp = F.regexp_extract(path, NAME_STAMP, 1)
    part = lambda start, length: F.substring(stamp, start, length).cast("int")
    stamped = F.when(stamp != "", F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2)))
    return F.coalesce(stamped, F.split(path, "/").getItem(2).try_cast("timestamp_ntz"))


def _with_footers(batches):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from shoplake.sources.files import open_file

    def footer(path):
        if path.endswith(".tmp"):
            return None, None
        with open_file(path) as handle:
            try:
                file = pq.ParquetFile(handle)
                return file.metadata.num_rows, ", ".join(f"{f.name} {f.type}" for f in file.schema_arrow)
            except (pa.ArrowInvalid, OSError):  # not a Parquet file, or a damaged footer
                return None, None

    for batch in batches:
        found = [footer(path) for path in batch.column("physical_path").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())],
                                         names=[*batch.schema.names, "footer_rows", "layout"])


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with the batch it belongs to (``file_path``).

    Further columns: size_bytes, modified_at, physical_path; footer_rows and layout (columns and
    types) of readable Parquet files, else NULL; and whether a raw load takes the file: parts of
    batch folders, and single files that are Parquet by name or content. Leftovers named
    ``.tmp`` and notes beside the batches are not taken. Names that start with '.' or '_'
    (checksums, commit markers) are not listed, as Spark's file listing leaves them out.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    part_of_batch = F.regexp_extract("path", LANDED_PATH + r"/.+$", 1)
    listed = files.select(
        F.when(part_of_batch != "", part_of_batch)
        .otherwise(F.regexp_extract("path", r"(raw/.*)$", 1)).alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("path").alias("physical_path"),
    )
    with_footers = listed.mapInArrow(_with_footers, T.StructType([*listed.schema, T.StructField("footer_rows", T.LongType()), T.StructField("layout", T.StringType())]))
    in_folder = ~F.col("physical_path").endswith(F.col("file_path"))
    return with_footers.withColumn("loadable", ~F.col("physical_path").endswith(".tmp") & (landed_path(F.col("file_path")) != "") & (
        in_folder | F.col("file_path").endswith(".parquet") | F.col("layout").isNotNull()))


def read_landed(spark: SparkSession, listing: DataFrame, table: str) -> list[DataFrame]:
    """The rows of all batches under a table's prefix, one DataFrame for each schema found in the files.

    Adds source_file (the batch's path) and extracted_at. The paths pass through Spark's driver,
    which lists every file of a read in any case.
    """
    files = listing.where(F.col("loadable") & F.col("layout").isNotNull() & F.col("file_path").startswith(f"raw/{table}/"))
    feeds = []
    for layout in files.groupBy("layout").agg(F.collect_list("physical_path").alias("paths")).orderBy("layout").collect():
        paths = [literal_path(path) for path in layout["paths"]]
        schema = spark.read.parquet(paths[0]).schema
        rows = spark.read.schema(schema).option("ignoreCorruptFiles", "true").parquet(*paths)
        source = landed_path(row_path(F.col("_metadata.file_path")))
        feeds.append(rows.withColumn("source_file", source).withColumn("extracted_at", extract_time(source)))
    return feeds or [spark.createDataFrame([], T.StructType([
        *_EMPTY_FEEDS[table].fields, T.StructField("source_file", T.StringType()), T.StructField("extracted_at", T.TimestampNTZType())]))]


def footer_rows(listing: DataFrame) -> DataFrame:
    """Rows that each landed batch promises in the footers of its files: (file_path, footer_rows).

    A part without a readable footer counts as one row. It yields none, so its batch is never complete.
    """
    return listing.where("loadable").groupBy("file_path").agg(F.sum(F.coalesce("footer_rows", F.lit(1))).alias("footer_rows"))
