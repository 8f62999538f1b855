"""Catalogue CSV parsing against a plain-Python reader, and the CSV write/read round trip."""

from collections import defaultdict

import pytest

from shoplake import schemas
from shoplake.plans.models import SalesModels
from shoplake.sources import csv_text
from tests.csv_reference import catalog_rows
from tests.helpers import data_dir, diff


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("block_lines", [2, 3, 65_536])
def test_parse_matches_plain_reader(spark, scale, block_lines):
    lines = spark.read.parquet(f"{data_dir(scale)}/catalog_csv.parquet")
    files = defaultdict(list)
    for r in sorted(lines.collect(), key=lambda r: (r.file_name, r.line_no)):
        files[r.file_name].append(r.line)
    got = csv_text.parse_catalog(lines, block_lines=block_lines).drop("record_line").collect()
    assert not diff(got, catalog_rows(files))


def test_quoting_edge_cases(spark):
    # Made-up catalogue lines: quoted commas, doubled quotes, a quoted line break,
    # edge spaces, an empty quoted field and an unquoted empty field.
    text = ['id,title,price,description,category,image,rating',
            '1," a, b ",1.50,"say ""hi""",,"",x',
            '2,lamp,"1,299.00","two',
            'lines",c,i,r',
            '']
    lines = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(text)],
                                  "file_name string, line_no long, line string")
    rows = csv_text.parse_catalog(lines, block_lines=2).orderBy("id").collect()
    assert len(rows) == 2
    assert rows[0].title == " a, b " and rows[0].description == 'say "hi"'
    assert rows[0].category is None and rows[0].image == ""
    assert rows[1].price is None and rows[1].description == "two\nlines"


def test_csv_round_trip(spark, tmp_path):
    raw = SalesModels.from_tables(spark, data_dir("odd")).raw_products
    path = str(tmp_path / "out")
    csv_text.write_csv(raw, path)
    csv_text.write_csv(raw, path)
    back = csv_text.read_csv(spark, path, schemas.RAW_PRODUCTS)
    assert not diff(back.collect(), raw.collect())


def test_price_lookup_last_record_wins(spark):
    lines = spark.createDataFrame(
        [("a.csv", 1, "id,title,price,description,category,image,rating"), ("a.csv", 2, "7,x,1.00,,,,"),
         ("a.csv", 3, "7,x,2.00,,,,"), ("b.csv", 1, "id,title,price,description,category,image,rating"),
         ("b.csv", 2, "8,y,N/A,,,,"), ("b.csv", 3, ",z,3.00,,,,")],
        "file_name string, line_no long, line string")
    from shoplake.plans.generate import price_lookup
    got = {r.product_id: r.price for r in price_lookup(csv_text.parse_catalog(lines)).collect()}
    assert {k: (str(v) if v is not None else None) for k, v in got.items()} == {7: "2.00", 8: None}


def test_catalog_files_read_like_lines(spark, tmp_path):
    folder = data_dir("odd")
    lines = spark.read.parquet(f"{folder}/catalog_csv.parquet")
    files = defaultdict(list)
    for r in sorted(lines.collect(), key=lambda r: (r.file_name, r.line_no)):
        files[r.file_name].append(r.line)
    for name, text in files.items():
        (tmp_path / name).write_text("\n".join(text), encoding="utf-8")
    got = csv_text.read_catalog_files(spark, str(tmp_path)).collect()
    assert not diff(got, catalog_rows(files))


def test_columns_are_found_by_name_and_broken_files_left_out(spark):
    # Made-up catalogues: reordered, extra and missing columns, a price that ends in a line break, an unclosed quote.
    files = {"a.csv": ["﻿Price,ID,colour,Title", '"12.50', '",1,red,lamp', "3.00,2,,desk"],
             "b.csv": ["id,title,price,description,category,image,rating", "3,chair,4.00,d,c,i,r"],
             "c.csv": ["id,title,price", '4,"sofa,1.00', "5,bed,2.00"], "d.csv": [""]}
    lines = spark.createDataFrame([(f, i, t) for f, text in files.items() for i, t in enumerate(text, 1)], "file_name string, line_no long, line string")
    got = {r.id: (r.title, r.price and str(r.price), r.category) for r in csv_text.parse_catalog(lines, block_lines=2).collect()}
    assert got == {1: ("lamp", None, None), 2: ("desk", "3.00", None), 3: ("chair", "4.00", "c")}
    assert [r.file_name for r in csv_text.unclosed_files(lines).collect()] == ["c.csv"]
    assert csv_text.parse_catalog(lines.limit(0)).count() == 0
