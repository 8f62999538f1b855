"""CSV text: parsing catalogue files held as numbered lines, and writing/reading CSV files.

Parsing works on (file_name, line_no, line) rows so that a file of any size is
split across tasks. A line starts a new record when the number of quote
characters before it in the file is even. That parity is a prefix sum, taken
in two levels: per block of ``block_lines`` lines (an aggregate), then within
each block (a window bounded by the block size). The same two levels give each
line the number of the line its record starts on. Only the lines of one
record are ever brought together, and each record is parsed by Spark's own CSV
reader (``from_csv``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoplake import schemas
from shoplake.operators.joins import join_small, materialize

# Columns of the product catalogue CSV, in their usual order.
CATALOG_HEADER = ("id", "title", "price", "description", "category", "image", "rating")

# Reading needs a text that stands for NULL besides the unquoted empty field; no cell holds this one.
NO_CELL = "\u0001no cell of a catalogue holds this text\u0001"

# Read options: RFC 4180 quoting with "" for a quote, spaces kept as written;
# an unquoted empty field is NULL while a quoted one ("") is the empty string.
CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NO_CELL,
    "emptyValue": "",
    "mode": "PERMISSIVE",
}

# Write options that read back to the same values with CSV_READ_OPTIONS plus
# multiLine: quotes doubled, spaces kept, NULL as an unquoted empty field,
# the empty string quoted, times with microseconds.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# A price is read only when its text is a plain decimal number.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

DEFAULT_BLOCK_LINES = 65_536


def csv_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Group numbered lines into CSV records: (file_name, record_line, record).

    record_line is the number of the record's first line; a record's lines are
    joined by line feeds. Lines are unique per (file_name, line_no).
    """
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    base = lines.select(
        "file_name", "line_no", "line",
        ((F.col("line_no") - 1) / F.lit(block_lines)).cast("bigint").alias("_block"),
        quotes.alias("_q"),
    )
    # Level 1: quote parity at the start of each block.
    per_block = base.groupBy("file_name", "_block").agg(F.sum("_q").alias("_bq"))
    blocks_before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_start = per_block.select(
        "file_name", "_block", F.coalesce(F.sum("_bq").over(blocks_before), F.lit(0)).alias("_q0"))
    # Level 2: parity at the start of each line, within its block.
    lines_before = Window.partitionBy("file_name", "_block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1)
    with_parity = join_small(base, block_start, ["file_name", "_block"], "inner").withColumn(
        "_starts", (F.col("_q0") + F.coalesce(F.sum("_q").over(lines_before), F.lit(0))) % 2 == 0)
    # Start line of each line's record: newest start in the block so far, else carried from earlier blocks.
    upto_line = Window.partitionBy("file_name", "_block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_start = with_parity.withColumn(
        "_in_block", F.max(F.when(F.col("_starts"), F.col("line_no"))).over(upto_line))
    last_start = with_start.groupBy("file_name", "_block").agg(F.max("_in_block").alias("_bs"))
    carried = last_start.select(
        "file_name", "_block", F.max("_bs").over(blocks_before).alias("_carry"))
    located = join_small(with_start, carried, ["file_name", "_block"], "inner").withColumn(
        "record_line", F.coalesce("_in_block", "_carry"))
    return located.groupBy("file_name", "record_line").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]),
            "\n").alias("record"))


def unclosed_files(lines: DataFrame) -> DataFrame:
    """Files with an odd number of quotes. From the unclosed one on, their records can't be told apart."""
    quotes = F.sum(F.length("line") - F.length(F.replace("line", F.lit('"'))))
    return lines.groupBy("file_name").agg(quotes.alias("quotes")).where("quotes % 2 = 1")


def parse_catalog(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Typed product records from catalogue CSV lines (header record and empty records skipped).

    The first record of each file names its columns, in any order and case; columns that a file
    lacks are NULL and others are ignored. Files with an unclosed quote are left out (see
    ``unclosed_files``). Columns: file_name, record_line, id, title, price, description, category,
    image, rating.
    """
    records = materialize(csv_records(join_small(lines, unclosed_files(lines), "file_name", "left_anti"), block_lines), "csv-records")
    headers = records.where("record_line = 1")
    commas = F.length("record") - F.length(F.replace("record", F.lit(",")))
    width = 1 + (headers.agg(F.max(commas)).first()[0] or 0)
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv("record", schema, CSV_READ_OPTIONS)
    cells = lambda r: F.array(*[r[f"c{i}"] for i in range(width)])
    names = headers.select("file_name", parsed.alias("r")).select("file_name", F.transform(
        cells(F.col("r")), lambda name: F.lower(F.trim(F.replace(name, F.lit("\ufeff"))))).alias("names"))
    data = records.where((F.col("record_line") > 1) & (F.col("record") != "")).select("file_name", "record_line", parsed.alias("r"))
    named = join_small(data, names, "file_name")
    cell = lambda name: F.get(cells(F.col("r")), F.array_position("names", F.lit(name)).cast("int") - 1)
    return type_catalog_fields(named.select("file_name", "record_line", *[cell(c).alias(c) for c in CATALOG_HEADER]))


def type_catalog_fields(fields: DataFrame) -> DataFrame:
    """Typed catalogue columns from text fields: id as bigint, price only when a plain decimal."""
    price = F.col("price")
    return fields.select(
        *[c for c in fields.columns if c not in CATALOG_HEADER],
        F.col("id").try_cast("bigint").alias("id"),
        "title",
        F.when(price.rlike(PLAIN_DECIMAL), price.try_cast(schemas.MONEY)).alias("price"),
        "description", "category", "image", "rating",
    )


def read_catalog_files(spark, path: str) -> DataFrame:
    """Typed product records from catalogue CSV files (header line, RFC 4180 quoting).

    Quoted line breaks need ``multiLine``, which reads each file in one task; for
    very large files, load them as numbered lines and use ``parse_catalog``.
    """
    schema = ", ".join(f"{c} string" for c in CATALOG_HEADER)
    raw = (spark.read.schema(schema).options(**CSV_READ_OPTIONS)
           .option("header", "true").option("multiLine", "true").csv(path))
    named = raw.withColumn("file_name", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1))
    return type_catalog_fields(named.select("file_name", *CATALOG_HEADER))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header line, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read CSV written by ``write_csv`` (or any RFC 4180 file with a header) with ``schema``."""
    opts = {**CSV_READ_OPTIONS, "header": "true", "multiLine": "true",
            "timestampNTZFormat": CSV_WRITE_OPTIONS["timestampNTZFormat"]}
    return spark.read.schema(schema).options(**opts).csv(path)
