"""Incremental loads take each landed file once, survive restarts and reject bad files whole."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.streaming import incremental
from tests.helpers import diff

T0 = dt.datetime(2026, 1, 1, 10, 0)


def _sale(sid, qty, price, updated, pid=1):
    return (sid, pid, qty, price, None if price is None else round(qty * price, 2), T0, 101000, updated)


def _land(spark, root, name, rows, extracted_at=None):
    schema = schemas.SALE_FILE
    df = spark.createDataFrame(rows, schema)
    if extracted_at is not None:
        from pyspark.sql import functions as F
        df = df.withColumn("extracted_at", F.lit(extracted_at).cast("timestamp_ntz"))
    df.coalesce(1).write.parquet(f"{root}/{name}")


def test_append_once_and_resume(spark, tmp_path):
    root = str(tmp_path)
    landing, ckpt = f"{root}/landing", f"{root}/ckpt"
    _land(spark, landing, "a", [_sale(1, 2, 5.0, T0), _sale(1, 2, 5.0, T0)])
    args = (spark, landing, schemas.SALE_FILE, schemas.RAW_SALES, schemas.RAW_SALES_LOAD_TIME,
            f"{root}/out", f"{root}/rejected", ckpt)
    incremental.incremental_append(*args)
    out = lambda: incremental.read_batches(spark, f"{root}/out", schemas.RAW_SALES).collect()
    assert len(out()) == 2
    # Made-up bad file: one amount too large for decimal(10,2).
    _land(spark, landing, "b", [_sale(2, 1, 1e9, T0), _sale(3, 1, 4.0, T0)])
    _land(spark, landing, "c", [_sale(4, 3, 2.5, T0)])
    incremental.incremental_append(*args)
    assert sorted(r.sales_id for r in out()) == [1, 1, 4]
    rejected = incremental.read_batches(spark, f"{root}/rejected", incremental.REJECTED_SCHEMA).collect()
    assert len(rejected) == 1 and rejected[0].bad_values == 2
    before = out()
    incremental.incremental_append(*args)
    assert not diff(out(), before)


def test_upsert_keeps_newest_version(spark, tmp_path):
    root = str(tmp_path)
    landing = f"{root}/landing"
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    _land(spark, landing, "a", [_sale(1, 1, 5.0, t1), _sale(2, 1, 6.0, None)], extracted_at=t1)
    _land(spark, landing, "b", [_sale(1, 4, 5.0, t2), _sale(None, 1, 1.0, t2), _sale(2, 2, 6.0, None)],
          extracted_at=t2)
    state = incremental.incremental_upsert_sales(spark, landing, f"{root}/state", f"{root}/quarantine",
                                                 f"{root}/rejected", f"{root}/ckpt", max_files_per_trigger=1,
                                                 bucket_width=2)
    rows = {r.sales_id: r.qty for r in state.read().collect()}
    # Sale 2 has no update time in either file: the later extract wins.
    assert rows == {1: 4, 2: 2}
    quarantined = incremental.read_batches(spark, f"{root}/quarantine", incremental.SALE_STATE).count()
    assert quarantined == 1


def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    root = str(tmp_path)
    landing = f"{root}/landing"
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    _land(spark, landing, "a", [_sale(1, 1, 5.0, t1), _sale(15, 1, 6.0, t1)], extracted_at=t1)
    args = (spark, landing, f"{root}/state", f"{root}/q", f"{root}/r", f"{root}/ckpt")
    incremental.incremental_upsert_sales(*args, bucket_width=10)
    _land(spark, landing, "b", [_sale(16, 2, 6.0, t2)], extracted_at=t2)
    state = incremental.incremental_upsert_sales(*args, bucket_width=10)
    log = spark.read.parquet(f"{root}/state/_commits").collect()
    assert sorted((r.batch_id, r.bucket) for r in log) == [(0, 0), (0, 1), (1, 1)]
    assert sorted(r.sales_id for r in state.read().collect()) == [1, 15, 16]


def _forget_last_commit(ckpt):
    """Make the checkpoint look as if the job died after its last batch wrote its output."""
    import os
    commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    for name in (f"{commits[-1]}", f".{commits[-1]}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    return commits[-1]


def test_replayed_batches_do_not_repeat(spark, tmp_path):
    root = str(tmp_path)
    landing = f"{root}/landing"
    t1 = T0
    for i, name in enumerate(("a", "b", "c")):
        _land(spark, landing, name, [_sale(10 * i + 1, 1, 5.0, t1), _sale(10 * i + 2, 2, 6.0, t1)], extracted_at=t1)
    append = (spark, landing, schemas.SALE_FILE, schemas.RAW_SALES, schemas.RAW_SALES_LOAD_TIME,
              f"{root}/out", f"{root}/rej", f"{root}/ckpt-a")
    incremental.incremental_append(*append, max_files_per_trigger=1)
    before = incremental.read_batches(spark, f"{root}/out", schemas.RAW_SALES).collect()
    assert _forget_last_commit(f"{root}/ckpt-a") == 2
    incremental.incremental_append(*append, max_files_per_trigger=1)
    after = incremental.read_batches(spark, f"{root}/out", schemas.RAW_SALES).collect()
    assert len(before) == 6 and not diff(after, before)

    upsert = (spark, landing, f"{root}/state", f"{root}/q", f"{root}/r", f"{root}/ckpt-u")
    first = incremental.incremental_upsert_sales(*upsert, max_files_per_trigger=1, bucket_width=5).read().collect()
    _forget_last_commit(f"{root}/ckpt-u")
    again = incremental.incremental_upsert_sales(*upsert, max_files_per_trigger=1, bucket_width=5).read().collect()
    assert len(first) == 6 and not diff(again, first)


def test_one_stream_per_export_format(spark, tmp_path):
    from shoplake.sources.landing_folder import SALE_TEXT_FILE
    from tests.test_landing_folder import _landing
    root = _landing(tmp_path)
    typed = (spark, str(root / "raw" / "raw_sales"), schemas.SALE_FILE, schemas.RAW_SALES,
             schemas.RAW_SALES_LOAD_TIME, f"{tmp_path}/typed", f"{tmp_path}/typed-rej", f"{tmp_path}/ckpt-t")
    incremental.incremental_append(*typed, name_glob="raw_sales_*.parquet")
    text = (spark, str(root / "raw" / "raw_sales"), SALE_TEXT_FILE, schemas.RAW_SALES,
            schemas.RAW_SALES_LOAD_TIME, f"{tmp_path}/text", f"{tmp_path}/text-rej", f"{tmp_path}/ckpt-x")
    incremental.incremental_append(*text, name_glob="RAW_SALES_EXPORT_*.parquet")
    typed_rows = incremental.read_batches(spark, f"{tmp_path}/typed", schemas.RAW_SALES).collect()
    text_rows = incremental.read_batches(spark, f"{tmp_path}/text", schemas.RAW_SALES).collect()
    assert sorted(r.sales_id for r in typed_rows) == [10, 11]
    assert [(r.sales_id, r.qty) for r in text_rows] == [(7, 4)]
    rejected = incremental.read_batches(spark, f"{tmp_path}/text-rej", incremental.REJECTED_SCHEMA).collect()
    assert len(rejected) == 1 and rejected[0].file_path.endswith("RAW_SALES_EXPORT_20250302_110000.parquet")


def test_upsert_goes_on_after_a_batch_with_only_a_rejected_file(spark, tmp_path):
    root = str(tmp_path)
    landing = f"{root}/landing/raw/raw_sales/2026-01-02"
    # Made-up bad batch of two part files: one value too large, so no part may load.
    schema = schemas.SALE_FILE
    bad = spark.createDataFrame([_sale(i, 1, 1e9 if i == 3 else 2.0, T0) for i in range(1, 9)], schema)
    bad.withColumn("extracted_at", F.lit(T0).cast("timestamp_ntz")).repartition(2).write.parquet(f"{landing}/bad.parquet")
    args = (spark, f"{root}/landing", f"{root}/state", f"{root}/quarantine", f"{root}/rejected", f"{root}/ckpt")
    assert incremental.incremental_upsert_sales(*args).read().count() == 0
    _land(spark, landing, "good.parquet", [_sale(9, 1, 2.0, T0)], extracted_at=T0)
    assert [r.sales_id for r in incremental.incremental_upsert_sales(*args).read().collect()] == [9]


def test_a_batch_spread_over_micro_batches_is_judged_as_one(spark, tmp_path):
    # Made-up batches of several files; one value of one file is too large.
    landing = f"{tmp_path}/landing/raw/raw_sales/2026-01-02"
    rows = lambda ids, bad=None: spark.createDataFrame([_sale(i, 1, 1e9 if i == bad else 2.0, T0) for i in ids], schemas.SALE_FILE).repartition(3)
    rows(range(1, 10), bad=3).write.parquet(f"{landing}/raw_sales_a.parquet")
    rows(range(11, 20)).write.parquet(f"{landing}/0f b%20+c")
    args = (spark, f"{tmp_path}/landing", schemas.SALE_FILE, schemas.RAW_SALES, schemas.RAW_SALES_LOAD_TIME, f"{tmp_path}/out", f"{tmp_path}/rejected", f"{tmp_path}/ckpt")
    for _ in range(2):
        incremental.incremental_append(*args, max_files_per_trigger=1)
        got = incremental.read_batches(spark, f"{tmp_path}/out", schemas.RAW_SALES).collect()
        assert sorted(r.sales_id for r in got) == list(range(11, 20))
    assert incremental.read_batches(spark, f"{tmp_path}/rejected", incremental.REJECTED_SCHEMA).count() == 1
    named = (*args[:5], f"{tmp_path}/named", f"{tmp_path}/named-rejected", f"{tmp_path}/named-ckpt")
    incremental.incremental_append(*named, name_glob="raw_sales_*.parquet")
    assert incremental.read_batches(spark, f"{tmp_path}/named-rejected", incremental.REJECTED_SCHEMA).count() == 1


def test_totals_are_published_after_each_file(spark, tmp_path):
    from pyspark.sql import types as T
    for i, name in enumerate(("a", "b", "c"), 1):
        _land(spark, f"{tmp_path}/landing", name, [_sale(i, i, 5.0, T0)])
    products = spark.createDataFrame([(1, "x", 10.0)], "product_id long, category string, price double").withColumn("price", F.col("price").cast("decimal(10,2)"))
    seen = []
    incremental.running_totals(spark, f"{tmp_path}/landing", products, f"{tmp_path}/state", f"{tmp_path}/rejected", f"{tmp_path}/ckpt", "category",
                               T.StringType(), "total_sales", max_files_per_trigger=1, publish=lambda t: seen.append(int(t.first().total_sales)))
    assert len(seen) == 3 and seen == sorted(seen) and seen[-1] == 60


def test_a_backlog_in_one_micro_batch_publishes_totals_after_each_file(spark, tmp_path):
    from pyspark.sql import types as T

    from shoplake.plans import publish
    # Made-up files; the first holds an amount that is too large.
    for name, rows in (("a", [_sale(1, 1, 1e9, T0)]), ("b", [_sale(2, 1, 5.0, T0)]), ("c", [_sale(3, 2, 5.0, T0), _sale(4, 1, 5.0, T0, pid=7)]), ("d", [_sale(5, 3, 5.0, T0)])):
        _land(spark, f"{tmp_path}/landing/raw/raw_sales/2026-01-02", name, rows)
    products = spark.createDataFrame([(1, "x", 10.0)], "product_id long, category string, price double").withColumn("price", F.col("price").cast("decimal(10,2)"))
    seen, shown = [], []

    def show(folder, columns):
        publish.point_table(spark, folder, columns, "analytics", "totals_of_a_backlog", f"{tmp_path}/warehouse")
        shown.append({r.category: r.total_sales for r in spark.table("analytics.totals_of_a_backlog").collect()})

    run = lambda: incremental.running_totals(spark, f"{tmp_path}/landing", products, f"{tmp_path}/state", f"{tmp_path}/rejected", f"{tmp_path}/ckpt", "category",
                                             T.StringType(), "total_sales", publish=lambda t: seen.append({r.category: r.total_sales for r in t.collect()}), publish_folder=show)
    run()
    assert seen == shown == [{}, {"x": 10}, {"x": 30, None: None}, {"x": 60, None: None}]
    _land(spark, f"{tmp_path}/landing/raw/raw_sales/2026-01-03", "e", [_sale(6, 4, 5.0, T0)])
    state = run()
    assert seen == shown and len(seen) == 5 and seen[-1] == {"x": 100, None: None}
    assert {r.category: r.total_sales for r in state.latest().collect()} == seen[-1]


def test_late_sales_of_a_backlog_change_their_own_month_after_their_file(spark, tmp_path):
    from pyspark.sql import types as T
    from shoplake.functions.time import month_bucket
    # Made-up files; the last one holds a sale of an earlier month.
    for name, month in (("a", 1), ("b", 2), ("c", 1)):
        rows = [(month, 1, month, 5.0, 5.0, dt.datetime(2026, month, 3), 101000, T0)]
        _land(spark, f"{tmp_path}/landing/raw/raw_sales/2026-03-02", name, rows)
    products = spark.createDataFrame([(1, 10.0)], "product_id long, price double").withColumn("price", F.col("price").cast("decimal(10,2)"))
    seen = []
    incremental.running_totals(spark, f"{tmp_path}/landing", products, f"{tmp_path}/state", f"{tmp_path}/rejected", f"{tmp_path}/ckpt", "order_month", T.DateType(),
                               "total_revenue", sale_group=month_bucket("dt_ordered"), publish=lambda t: seen.append({r.order_month.month: r.total_revenue for r in t.collect()}))
    assert seen == [{1: 10}, {1: 10, 2: 20}, {1: 20, 2: 20}]


def test_a_bucket_is_written_in_few_files_however_many_tasks_hold_its_rows(spark, tmp_path):
    import glob
    schema = schemas.SALE_FILE.__class__([f for f in schemas.SALE_FILE.fields if f.name == "sales_id"])
    state = incremental.BucketedState(spark, str(tmp_path), schema, "sales_id", bucket_width=1000)
    state.commit(spark.range(2000).withColumnRenamed("id", "sales_id").repartition(20), 0, {0, 1})
    for bucket in (0, 1):
        assert 1 <= len(glob.glob(f"{tmp_path}/v=0/bucket={bucket}/*.parquet")) <= incremental.FILES_PER_BUCKET
    assert state.read().distinct().count() == 2000


def test_a_landed_file_is_named_once_however_many_rows_it_holds(spark, tmp_path, monkeypatch):
    named = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def path_of(path):
        named.add(1)
        return path

    monkeypatch.setattr(incremental, "row_path", path_of)
    for i, name in enumerate(("a", "b", "c")):
        _land(spark, f"{tmp_path}/landing/raw/raw_sales/2026-01-02", name, [_sale(1000 * i + j, 1, 5.0, T0) for j in range(200)])
    seen = []
    incremental.load_landed_batches(spark, f"{tmp_path}/landing", schemas.SALE_FILE, f"{tmp_path}/ckpt",
                                    lambda rows, _: seen.extend(rows.groupBy("source_file").count().collect()))
    assert sorted(map(tuple, seen)) == [(f"raw/raw_sales/2026-01-02/{name}", 200) for name in "abc"]
    assert 3 <= named.value < 200


def test_landed_files_are_named_without_reading_them(spark, tmp_path):
    # Made-up names with characters that paths encode, and a file that no reader could open.
    folder = tmp_path / "landing" / "raw" / "raw_sales" / "2026-01-02"
    names = ["a b", "100%25 [x]+#1", "{2}?é", "plain.parquet"]
    for i, name in enumerate(names):
        _land(spark, str(tmp_path / "made"), str(i), [_sale(i, 1, 5.0, T0)])
        (folder / name).mkdir(parents=True)
        made, = (tmp_path / "made" / str(i)).glob("*.parquet")
        (folder / name / f"part {name}").write_bytes(made.read_bytes())
    seen = []
    incremental.load_landed_batches(spark, f"{tmp_path}/landing", schemas.SALE_FILE, f"{tmp_path}/ckpt",
                                    lambda rows, _: seen.extend(rows.select("source_file", "sales_id").collect()))
    assert sorted(map(tuple, seen)) == sorted((f"raw/raw_sales/2026-01-02/{name}", i) for i, name in enumerate(names))
    (folder / "damaged").write_bytes(b"made up for the test")
    assert incremental._file_paths(spark, [str(folder)]).count() == len(names) + 1
