"""Load newly landed files once each, resuming from a streaming checkpoint.

The landing folder is read as a file stream; Spark's checkpoint records which
files each micro-batch took, so a restarted job neither loses nor repeats a
file. A landed batch of several files is taken in whole with its first file, so
it is accepted or rejected as one, exactly as the batch raw loads do.

Every micro-batch writes its output under a folder named by the batch id,
replacing that folder, so a batch that is replayed after a failure rewrites
the same result instead of adding it twice. Keyed state (the current row per
sale, running monthly totals) is kept as one immutable version per batch; a
batch builds its version from the newest committed earlier version plus its
own rows, and then records the commit.
"""

from __future__ import annotations

import datetime as dt
import fnmatch
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from shoplake import schemas
from shoplake.operators.dedup import asc_nulls_first, keep_first
from shoplake.operators.joins import join_small, small_side
from shoplake.plans import marts, staging
from shoplake.sources.files import few_listing_tasks, literal_path
from shoplake.sources.landing_folder import LANDED_PATH, landed_path, row_path
from shoplake.sources.raw_load import DEFAULT_AS_OF, FILE, load_raw

BATCH_COL = "batch_id"
FILES_PER_BUCKET = 4


def load_landed_batches(spark: SparkSession, landing_dir: str, file_schema: T.StructType, checkpoint: str,
                        handle: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None,
                        name_glob: str = "*") -> None:
    """Call ``handle(rows, batch_id)`` for everything that has landed since the last time, then stop.

    The stream only tells which files are new. The rows are those of the landed batches that the
    files belong to, each read whole when its first file is met and never again, so a batch whose
    files are spread over several micro-batches is still accepted or rejected as one. Batches must
    therefore land complete, as renaming a finished folder does. ``name_glob`` selects batches by
    their own name (for example ``raw_sales_*.parquet``) where a prefix holds several formats;
    leftovers named ``.tmp`` are never taken.
    """
    taken, name = f"{checkpoint.rstrip('/')}-taken", F.substring_index("source_file", "/", -1)
    wanted = F.regexp_like(name, F.lit("^" + fnmatch.translate(name_glob))) & ~name.endswith(".tmp")
    listed = T.StructType([T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
                           T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])
    reader = spark.readStream.format("binaryFile").schema(listed).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def unit(path: Column) -> Column:
        return F.when(landed_path(path) != "", landed_path(path)).otherwise(path)

    def each(files: DataFrame, batch_id: int) -> None:
        log = read_batches(spark, taken, T.StructType([T.StructField("source_file", T.StringType()), T.StructField(BATCH_COL, T.LongType())]))
        folder = F.regexp_extract("path", "^(.*?" + LANDED_PATH + ")", 1)
        found = (files.select(unit(F.col("path")).alias("source_file"), F.when(folder != "", folder).otherwise(F.col("path")).alias("folder")).distinct()
                 .where(wanted).join(log.where(F.col(BATCH_COL) < batch_id), "source_file", "left_anti").collect())
        if found:
            folders = [literal_path(f["folder"]) for f in found]
            read = spark.read.schema(file_schema).option("recursiveFileLookup", "true").parquet(*folders)
            rows = _with_source_file(read, _file_paths(spark, folders), lambda path: unit(row_path(path)))
        else:
            rows = spark.createDataFrame([], T.StructType([*file_schema.fields, T.StructField("source_file", T.StringType())]))
        handle(rows, batch_id)
        _write_batch(spark.createDataFrame([(f["source_file"],) for f in found], "source_file string"), taken, batch_id)

    with few_listing_tasks(spark):
        query = (reader.load(landing_dir).select("path").writeStream.foreachBatch(each)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()


def _file_paths(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The ``_path`` of every file in ``folders``, as its rows have it; the files are listed, not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
            .select(F.col("_metadata.file_path").alias("_path")).distinct())


def _with_source_file(rows: DataFrame, paths: DataFrame, name_of: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with the ``source_file`` that ``name_of`` makes of their file's path, worked out once per file in ``paths``."""
    names = paths.withColumn("source_file", name_of(F.col("_path")))
    return join_small(rows.withColumn("_path", F.col("_metadata.file_path")), names, "_path").drop("_path")


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Union of every batch folder written under ``root`` (empty if none yet)."""
    try:
        return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class VersionedState:
    """Keyed state kept as one immutable folder per batch id, plus a commit log."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _commits(self) -> list[int]:
        log = read_batches(self.spark, f"{self.root}/_commits",
                           T.StructType([T.StructField(BATCH_COL, T.LongType())]))
        return [r[0] for r in log.distinct().collect()]

    def latest_before(self, batch_id: int) -> DataFrame | None:
        earlier = [b for b in self._commits() if b < batch_id]
        if not earlier:
            return None
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={max(earlier)}")

    def latest(self) -> DataFrame:
        committed = self._commits()
        if not committed:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={max(committed)}")

    def commit(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")
        marker = self.spark.createDataFrame([(batch_id,)], f"{BATCH_COL} long")
        _write_batch(marker, f"{self.root}/_commits", batch_id)


class BucketedState:
    """Keyed state split into key-range buckets; a batch rewrites only the buckets it touches.

    Batch ``b`` writes the new contents of each touched bucket under ``v=b`` and
    logs (b, bucket) pairs. The state as of a batch is, per bucket, the newest
    logged version before it. New keys (increasing sale ids) and corrections of
    recent ones touch few buckets, so the work per batch follows the batch, not
    the size of the whole state.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str,
                 bucket_width: int = 1_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.bucket_width = bucket_width
        self._log_schema = T.StructType([T.StructField(BATCH_COL, T.LongType()),
                                         T.StructField("bucket", T.LongType())])

    def bucket_of(self, key: Column | str) -> Column:
        k = F.col(key) if isinstance(key, str) else key
        return F.floor(k / F.lit(self.bucket_width)).cast("bigint")

    def _versions(self, before: int | None) -> dict[int, int]:
        log = read_batches(self.spark, f"{self.root}/_commits", self._log_schema)
        if before is not None:
            log = log.where(F.col(BATCH_COL) < before)
        rows = log.groupBy("bucket").agg(F.max(BATCH_COL).alias("v")).collect()
        return {r["bucket"]: r["v"] for r in rows}

    def read(self, buckets: set[int] | None = None, before: int | None = None) -> DataFrame:
        versions = self._versions(before)
        paths = [f"{self.root}/v={v}/bucket={b}" for b, v in versions.items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def commit(self, df: DataFrame, batch_id: int, touched: set[int]) -> None:
        """Replace the ``touched`` buckets; none if every file of the batch was rejected."""
        data = df.select(*self.schema.fieldNames(), self.bucket_of(self.key).alias("bucket"))
        # A few files for each bucket, however many tasks the rows come from.
        (data.repartition("bucket", F.pmod(F.hash(self.key), F.lit(FILES_PER_BUCKET)))
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/v={batch_id}"))
        log = self.spark.createDataFrame([(batch_id, b) for b in sorted(touched)], self._log_schema)
        _write_batch(log, f"{self.root}/_commits", batch_id)


def _accepted(batch: DataFrame, target: T.StructType, load_col: str, as_of, keep=("extracted_at",)):
    return load_raw([batch], target, load_col, as_of, keep=keep)


REJECTED_SCHEMA = T.StructType([T.StructField(FILE, T.StringType()), T.StructField("rows", T.LongType()),
                                T.StructField("bad_values", T.LongType())])


def incremental_append(spark: SparkSession, landing_dir: str, file_schema: T.StructType,
                       target: T.StructType, load_time_col: str, target_dir: str, rejected_dir: str,
                       checkpoint: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
                       max_files_per_trigger: int | None = None, name_glob: str = "*") -> None:
    """Append each new file's rows (target layout) to ``target_dir`` once; report rejected files."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        load = load_raw([batch], target, load_time_col, as_of, keep=())
        _write_batch(load.rows, target_dir, batch_id)
        rejected = load.files.where(F.col("status") == "rejected").select(FILE, "rows", "bad_values")
        _write_batch(rejected, rejected_dir, batch_id)

    load_landed_batches(spark, landing_dir, file_schema, checkpoint, handle, max_files_per_trigger, name_glob)


# Newest version of a sale: greatest updated_at (NULL oldest), then the later
# extract, then the first in ascending (qty, unit_price, total_amt, sale_date,
# cust_id, product_id), NULL first.
def sale_version_order() -> list:
    return [
        F.col("updated_at").desc_nulls_last(),
        F.col("extracted_at").desc_nulls_last(),
        *asc_nulls_first("qty", "unit_price", "total_amt", "sale_date", "cust_id", "product_id"),
    ]

SALE_STATE = T.StructType([*schemas.RAW_SALES.fields, T.StructField("extracted_at", schemas.TS)])


def incremental_upsert_sales(spark: SparkSession, landing_dir: str, state_dir: str, quarantine_dir: str,
                             rejected_dir: str, checkpoint: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
                             max_files_per_trigger: int | None = None,
                             bucket_width: int = 1_000_000, name_glob: str = "*") -> BucketedState:
    """Merge each new sales file into a current-state table keyed by sales_id (newest version wins).

    Only the sales_id ranges a file touches are read and rewritten.
    """
    state = BucketedState(spark, state_dir, SALE_STATE, "sales_id", bucket_width)
    file_schema = T.StructType([*schemas.SALE_FILE.fields, T.StructField("extracted_at", schemas.TS)])

    def handle(batch: DataFrame, batch_id: int) -> None:
        load = _accepted(batch, schemas.RAW_SALES, schemas.RAW_SALES_LOAD_TIME, as_of)
        rows = load.traced_rows.select(*SALE_STATE.fieldNames())
        _write_batch(load.traced_rows.where(F.col("sales_id").isNull()), quarantine_dir, batch_id)
        _write_batch(load.files.where(F.col("status") == "rejected").select(FILE, "rows", "bad_values"),
                     rejected_dir, batch_id)
        keyed = rows.where(F.col("sales_id").isNotNull())
        touched = {r[0] for r in keyed.select(state.bucket_of("sales_id")).distinct().collect()}
        merged = state.read(touched, before=batch_id).unionByName(keyed)
        state.commit(keep_first(merged, ["sales_id"], sale_version_order()), batch_id, touched)

    load_landed_batches(spark, landing_dir, file_schema, checkpoint, handle, max_files_per_trigger, name_glob)
    return state


def _totals_after_each_file(changes: DataFrame, group_name: str, total_name: str, files: int) -> DataFrame:
    """The totals of every group as they stand after each of ``files`` files, numbered from 1 in ``after``.

    ``changes`` holds what each file adds to a group; what was there before has number 0.
    """
    in_order = Window.partitionBy(group_name).orderBy("after")
    until = F.coalesce(F.lead("after").over(in_order), F.lit(files + 1)) - 1
    return (changes.groupBy(group_name, "after").agg(F.sum(total_name).alias(total_name))
            .withColumns({total_name: F.sum(total_name).over(in_order).cast(schemas.AMOUNT), "_until": until})
            .withColumn("after", F.explode(F.sequence("after", "_until"))).where("after > 0").drop("_until"))


def running_totals(spark: SparkSession, landing_dir: str, products: DataFrame, state_dir: str,
                   rejected_dir: str, checkpoint: str, group_name: str, group_type: T.DataType,
                   total_name: str, sale_group: Column | None = None,
                   as_of: str | dt.datetime = DEFAULT_AS_OF, max_files_per_trigger: int | None = None,
                   name_glob: str = "*", publish: Callable[[DataFrame], object] | None = None,
                   publish_folder: Callable[[str, T.StructType], object] | None = None) -> VersionedState:
    """Keep catalogue-price sales totals per group up to date as sale files land.

    The group is the product column ``group_name`` (such as category) or, with
    ``sale_group``, an expression over the staged sale (such as its month).
    ``products`` is the staged product table (static); each sale counts once per
    product version, unmatched sales with NULL price. Each batch is summed per
    file, product and group before the join, then added to the totals of earlier
    batches. Late sales update the total of their own group, however late they land.

    ``publish`` is called with the totals after each landed file, in the order of the files' paths,
    which begin with their dates. A micro-batch of many files works out all of these totals at
    once and writes them to a folder per file. ``publish_folder`` is called with that folder and
    its schema instead, for tables that only need to be pointed at it; a folder without totals
    may not exist. A replayed micro-batch publishes its totals again.
    """
    products_side = small_side(products, write=False)
    state_schema = T.StructType([T.StructField(group_name, group_type), T.StructField(total_name, schemas.AMOUNT)])
    state = VersionedState(spark, state_dir, state_schema)
    file_schema = schemas.SALE_FILE

    def handle(batch: DataFrame, batch_id: int) -> None:
        load = load_raw([batch], schemas.RAW_SALES, schemas.RAW_SALES_LOAD_TIME, as_of, keep=())
        _write_batch(load.files.where(F.col("status") == "rejected").select(FILE, "rows", "bad_values"),
                     rejected_dir, batch_id)
        sales = staging.stg_sales(load.traced_rows, as_of, carry=(FILE,))
        groups = {FILE: F.col(FILE)} if sale_group is None else {FILE: F.col(FILE), group_name: sale_group}
        added = marts.catalogue_revenue(sales, products_side, groups, (group_name,) if sale_group is None else (), total_name=total_name)
        landed = [row[FILE] for row in load.files.select(FILE).orderBy(FILE).collect()]
        numbers = spark.createDataFrame([*enumerate(landed, 1)], f"after int, {FILE} string")
        changes = added.join(F.broadcast(numbers), FILE).select("after", group_name, total_name)
        previous = state.latest_before(batch_id)
        if previous is not None:
            changes = changes.unionByName(previous.withColumn("after", F.lit(0)))
        files = max(len(landed), 1)
        folder = f"{state.root}/_files/{BATCH_COL}={batch_id}"
        # The totals are few but make a folder per file, so every core writes some.
        tasks = min(files, spark.sparkContext.defaultParallelism)
        (_totals_after_each_file(changes, group_name, total_name, files).repartition(tasks, "after")
         .write.mode("overwrite").partitionBy("after").parquet(folder))
        state.commit(read_batches(spark, f"{folder}/after={files}", state_schema), batch_id)
        for number in range(1, files + 1):
            if publish:
                publish(read_batches(spark, f"{folder}/after={number}", state_schema))
            if publish_folder:
                publish_folder(f"{folder}/after={number}", state_schema)

    load_landed_batches(spark, landing_dir, file_schema, checkpoint, handle, max_files_per_trigger, name_glob)
    return state
