"""Loading a real landing folder: formats by name, whole-file rejection and skipped files."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from shoplake.plans import jobs
from shoplake.plans.models import SalesModels
from shoplake.sources import landing

T = dt.datetime(2025, 1, 1, 1, 0)


def _write(path, table):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, str(path))


def _products(ids, prices, upper=False):
    cols = {
        "id": pa.array(ids, pa.int64()),
        "title": pa.array([f" item {i} " for i in ids]),
        "price": pa.array(prices, pa.float64()),
        "description": pa.array(["d"] * len(ids)),
        "category": pa.array(["tools"] * len(ids)),
        "image": pa.array([None] * len(ids), pa.string()),
        "rating": pa.array(["{'rate': 4}"] * len(ids)),
        "updated_at": pa.array([T] * len(ids), pa.timestamp("us")),
    }
    if upper:
        # Upper-case names, reordered, one extra column and one missing (rating).
        cols = {k.upper(): v for k, v in reversed(list(cols.items())) if k != "rating"}
        cols["EXTRA"] = pa.array(["x"] * len(ids))
    return pa.table(cols)


def _landing(tmp_path):
    # Every file below is made up for the test.
    root = tmp_path / "landing"
    p = root / "raw" / "raw_products"
    _write(p / "2025-01-01" / "raw_products_20250101_010000.parquet", _products([1, 2], [1.005, 20.0]))
    _write(p / "2025-02-01" / "raw_products_20250201_010000.parquet", _products([1, 3], [2.5, None], upper=True))
    _write(p / "2025-03-01" / "raw_products_20250301_010000.parquet", _products([1, 4], [3.0, 1e9]))
    (p / "2025-03-01" / "raw_products_20250301_010000_retry.parquet").write_bytes(b"not parquet at all")
    (p / "2025-03-01" / "raw_products_20250301_010000_notes.txt").write_text("notes")
    s = root / "raw" / "raw_sales"
    sales = pa.table({
        "sales_id": pa.array([10, 11], pa.int64()), "product_id": pa.array([1, 2], pa.int64()),
        "qty": pa.array([2, 1], pa.int64()), "unit_price": pa.array([5.0, 20.0]),
        "total_amt": pa.array([10.0, 20.0]), "sale_date": pa.array([T, T], pa.timestamp("us")),
        "cust_id": pa.array([101000, None], pa.int64()), "updated_at": pa.array([T, None], pa.timestamp("us"))})
    _write(s / "2025-07-31" / "raw_sales_20250731_120000.parquet", sales)
    text = {"SALE_DATE": ["2025-01-02 10:00:00"], "SALES_ID": [" 7"], "CUST_ID": [None], "PRODUCT_ID": ["1"],
            "QTY": ["4.0"], "UNIT_PRICE": ["19.99"], "UPDATED_AT": [None], "CHANNEL": ["web"]}
    as_text = lambda d: pa.table({k: pa.array(v, pa.string()) for k, v in d.items()})
    _write(s / "2025-01-31" / "RAW_SALES_EXPORT_20250131_070000.parquet", as_text(text))
    bad_text = dict(text, QTY=["N/A"])
    _write(s / "2025-03-02" / "RAW_SALES_EXPORT_20250302_110000.parquet", as_text(bad_text))
    return root


def test_landing_folder_load(spark, tmp_path):
    root = _landing(tmp_path)
    m = SalesModels.from_landing(spark, str(root), as_of="2025-04-01 00:00:00")
    products = sorted((r.id, None if r.price is None else str(r.price), r.rating) for r in m.raw_products.collect())
    assert products == [(1, "1.01", "{'rate': 4}"), (1, "2.50", None), (2, "20.00", "{'rate': 4}"), (3, None, None)]
    sales_ids = sorted(r.sales_id for r in m.raw_sales.collect())
    assert sales_ids == [7, 10, 11]
    scan = landing.stage_scan(m.listing, [m.product_feed, *m.sale_feeds])
    by_path = {r.file_path.rsplit("/", 1)[1]: r.rows for r in scan.collect()}
    assert "raw_products_20250301_010000_notes.txt" not in by_path
    assert by_path["raw_products_20250301_010000_retry.parquet"] == 0
    skipped = {r.file_path.rsplit("/", 1)[1]: r.reason
               for r in landing.skipped_files(scan, [m.raw_products_load, m.raw_sales_load]).collect()}
    assert skipped == {"raw_products_20250301_010000.parquet": "bad_value",
                       "raw_products_20250301_010000_retry.parquet": "no_rows",
                       "RAW_SALES_EXPORT_20250302_110000.parquet": "bad_value"}
    times = {r.source_file.rsplit("/", 1)[1]: r.extracted_at for r in m.product_feed.collect()}
    assert times["raw_products_20250201_010000.parquet"] == dt.datetime(2025, 2, 1, 1, 0)


def test_nightly_over_landing_folder(spark, tmp_path):
    root = _landing(tmp_path)
    result = jobs.nightly_from_landing(spark, str(root), str(tmp_path / "warehouse"), "2025-01-20 00:00:00")
    status = {r.file_path.rsplit("/", 1)[1]: (r.status, r.rows_loaded) for r in result["loads"].collect()}
    assert status["raw_products_20250101_010000.parquet"] == ("loaded", 2)
    assert status["raw_products_20250301_010000.parquet"] == ("skipped", 0)
    assert result["tests"].count() == 15
    counts = {r.relation: r.row_count for r in result["published"].collect()}
    assert counts["raw.raw_products"] == 4 and counts["raw.raw_sales"] == 3
    assert counts["analytics.fct_sales"] == 3


def test_command_line_stops_on_stale_sources(tmp_path):
    from shoplake.__main__ import main
    root = _landing(tmp_path)
    code = main(["nightly", "--landing", str(root), "--warehouse", str(tmp_path / "w"),
                 "--as-of", "2030-01-01 00:00:00"])
    assert code == 1


def test_file_cut_short_is_rejected_whole(spark, tmp_path):
    from shoplake.sources import landing_folder
    root = tmp_path / "landing"
    p = root / "raw" / "raw_products"
    _write(p / "2025-01-01" / "raw_products_20250101_010000.parquet", _products([1, 2], [1.0, 2.0]))
    # A made-up extract whose second row group is damaged after it was written.
    ids = list(range(10, 20010))
    damaged = p / "2025-02-01" / "raw_products_20250201_010000.parquet"
    damaged.parent.mkdir(parents=True)
    pq.write_table(_products(ids, [5.0] * len(ids)), str(damaged), row_group_size=10000, compression="snappy",
                   use_dictionary=False)
    chunk = pq.ParquetFile(str(damaged)).metadata.row_group(1).column(1)
    with open(damaged, "r+b") as f:
        f.seek(chunk.data_page_offset + 40)
        f.write(b"\xff" * min(2000, chunk.total_compressed_size - 80))
    m = SalesModels.from_landing(spark, str(root), as_of="2025-03-01 00:00:00")
    footers = {r.file_path.rsplit("/", 1)[1]: r.footer_rows
               for r in landing_folder.footer_rows(m.listing).collect()}
    assert footers["raw_products_20250201_010000.parquet"] == 20000
    assert sorted(r.id for r in m.raw_products.collect()) == [1, 2]
    files = {r.file_path.rsplit("/", 1)[1]: (r.rows < 20000, r.incomplete, r.status)
             for r in m.raw_products_load.files.collect()}
    assert files["raw_products_20250201_010000.parquet"] == (True, True, "rejected")
    scan = landing.stage_scan(m.listing, [m.product_feed])
    reasons = {r.file_path.rsplit("/", 1)[1]: r.reason
               for r in landing.skipped_files(scan, [m.raw_products_load]).collect()}
    assert reasons == {"raw_products_20250201_010000.parquet": "incomplete"}


def test_names_and_number_of_files_do_not_matter(spark, tmp_path):
    # The same made-up extracts under other names: a folder of parts, names with special characters, no ending.
    named = _landing(tmp_path / "named")
    other = tmp_path / "other" / "landing" / "raw"
    p, s = other / "raw_products", other / "raw_sales"
    _write(p / "2025-01-01" / "0a1b" / "part one.dat", _products([1], [1.005]))
    _write(p / "2025-01-01" / "0a1b" / "deeper" / "100%25 [x]+#1", _products([2], [20.0]))
    _write(p / "2025-02-01" / "c{2}", _products([1, 3], [2.5, None], upper=True))
    _write(p / "2025-03-01" / "d4" / "good", _products([1], [3.0]))
    _write(p / "2025-03-01" / "d4" / "bad", _products([4], [1e9]))
    _write(p / "2025-03-02" / "unfinished.parquet.tmp", _products([9], [9.0]))
    (p / "2025-03-02" / "notes").write_text("notes")
    _write(p / "2025-03-02" / "half", _products([8], [8.0]))
    (p / "2025-03-03" / "e5").mkdir(parents=True)
    _write(p / "2025-03-03" / "e5" / "whole", _products([7], [7.0]))
    (p / "2025-03-03" / "e5" / "broken").write_bytes(b"PAR1 made up")
    for i, old in enumerate(sorted((named / "raw" / "raw_sales").glob("*/*.parquet"))):
        _write(s / old.parent.name / f"renamed {i}", pq.read_table(str(old)))
    a = SalesModels.from_landing(spark, str(named), as_of="2025-04-01 00:00:00")
    b = SalesModels.from_landing(spark, str(other.parent), as_of="2025-04-01 00:00:00")
    assert sorted(map(str, b.raw_sales.collect())) == sorted(map(str, a.raw_sales.collect()))
    extra = {8: "half"}
    assert sorted(str(r) for r in b.raw_products.collect() if r.id not in extra) == sorted(map(str, a.raw_products.collect()))
    scan = landing.stage_scan(b.listing, [b.product_feed])
    report = {r.file_path.split("/", 2)[2]: (r.status, r.landed_rows, r.rows_loaded)
              for r in landing.load_report(scan, [b.raw_products_load]).where("table_name = 'raw_products'").collect()}
    assert report == {"2025-01-01/0a1b": ("loaded", 2, 2), "2025-02-01/c{2}": ("loaded", 2, 2), "2025-03-01/d4": ("skipped", 2, 0),
                      "2025-03-02/half": ("loaded", 1, 1), "2025-03-03/e5": ("skipped", 1, 0)}


def test_report_and_quarantine_open_no_accepted_file(spark, tmp_path):
    root = _landing(tmp_path)
    m = SalesModels.from_landing(spark, str(root), as_of="2025-04-01 00:00:00")
    loads = {"raw_products": m.raw_products_load, "raw_sales": m.raw_sales_load}
    before = {r.file_path: r.rows for r in landing.stage_scan(m.listing, [m.product_feed, *m.sale_feeds]).collect()}
    for load in loads.values():
        for file in load.files.where("status = 'loaded'").collect():
            (root / file.file_path).unlink()
    scan = landing.stage_scan(m.listing, [m.product_feed, *m.sale_feeds], whole_folder=True)
    assert {r.file_path: r.rows for r in scan.collect()} == before
    held = jobs.quarantine(spark, loads, str(tmp_path / "warehouse")).collect()
    assert sorted((r.table_name, r.failing, r.landed.get("id") or r.landed["SALES_ID"]) for r in held) == [
        ("raw_products", [], "1"), ("raw_products", ["price"], "4"), ("raw_sales", ["qty"], " 7")]


def test_quarantine_is_the_same_however_many_files_are_rejected(spark, tmp_path, monkeypatch):
    m = SalesModels.from_landing(spark, str(_landing(tmp_path)), as_of="2025-04-01 00:00:00")
    loads = {"raw_products": m.raw_products_load, "raw_sales": m.raw_sales_load}
    named = sorted(map(str, jobs.quarantine(spark, loads, str(tmp_path / "named")).collect()))
    monkeypatch.setattr(jobs, "MOST_NAMED_FILES", 0)
    assert sorted(map(str, jobs.quarantine(spark, loads, str(tmp_path / "joined")).collect())) == named != []


def test_quarantine_without_rejected_files_is_empty(spark, tmp_path):
    root = tmp_path / "landing"
    _write(root / "raw" / "raw_products" / "2025-01-01" / "good", _products([1, 2], [1.0, None]))
    m = SalesModels.from_landing(spark, str(root))
    held = jobs.quarantine(spark, {"raw_products": m.raw_products_load, "raw_sales": m.raw_sales_load}, str(tmp_path / "warehouse"))
    assert held.columns == ["table_name", "file_path", "failing", "landed"] and held.count() == 0
