"""Web archives (WARC 1.1) written from a table and read back as a table of bounded chunks.

No record is held whole while it is written or read. A payload longer than a segment becomes a
``response`` record followed by ``continuation`` records, as the format allows; the reader
streams each file and returns one row per chunk, numbered within its record, with the length
and digest of the payload up to there. The row marked ``last`` has those of the full payload.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import urllib.parse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.operators.joins import join_small
from shoplake.sources.files import open_file

SEGMENT_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
# Largest table of repeated payloads that is broadcast.
BROADCAST_PAYLOADS = 500_000

_ID = "<urn:record:{}>"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = ("record_id string, record_type string, target_uri string, refers_to string, chunk int, data binary, "
          "payload_bytes long, payload_sha256 string, last boolean, intact boolean")


def mark_revisits(records: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``records`` with ``payload`` in bytes, its ``payload_sha256``, and ``refers_to``.

    ``refers_to`` is the smallest ``record_id`` with the same payload, if that is another record and
    the payload has ``min_bytes``; else NULL.
    """
    kept = [c for c in records.columns if c.lower() not in ("payload", "payload_sha256", "refers_to")]
    payload = F.coalesce(records["payload"].cast("binary"), F.lit(b""))
    hashed = records.select(*[records[c] for c in kept], payload.alias("payload"), F.sha2(payload, 256).alias("payload_sha256"))
    repeated = (hashed.where(F.octet_length("payload") >= min_bytes).groupBy("payload_sha256")
                .agg(F.min("record_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    joined = join_small(hashed, repeated, "payload_sha256", "left", max_rows=BROADCAST_PAYLOADS)
    return joined.withColumn("refers_to", F.when(~F.col("refers_to").eqNullSafe(F.col("record_id")), F.col("refers_to")))


def _urn(key: str | Column) -> Column:
    name = F.url_encode(F.coalesce(F.col(key).cast("string"), F.lit("")))
    return F.concat(F.lit(_ID.split("{")[0]), name, F.lit(">"))


def write_archive(records: DataFrame, path: str, date: dt.datetime | None = None, min_bytes: int = 100,
                  segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``record_id``, ``url`` and ``payload`` (text or bytes) as WARC files in the new folder ``path``.

    A payload of at least ``min_bytes`` that another record has as well is written once, with the
    smallest ``record_id``; the other records are written as revisits of that one. NULL payloads are
    empty, a NULL ``record_id`` is read back as NULL, a NULL ``url`` leaves its field out, and line
    breaks in a url are percent-encoded. Repeated rows are written as often as they occur; other
    columns are ignored, and an empty table gives files without records. Spark names the files.
    """
    marked = mark_revisits(records.select("record_id", "url", "payload"), min_bytes)
    size = F.octet_length("payload")
    segments = F.when(F.col("refers_to").isNull(), F.greatest(F.lit(1), F.ceil(size / segment_bytes))).otherwise(1)
    cut = marked.withColumn("segments", segments.cast("int")).withColumn("segment", F.explode(F.sequence(F.lit(1), "segments")))
    first, revisit, parts = F.col("segment") == 1, F.col("refers_to").isNotNull(), F.col("segments") > 1
    block = F.when(revisit, F.lit(b"")).otherwise(F.substring("payload", (F.col("segment") - 1) * segment_bytes + 1, F.lit(segment_bytes)))
    http = F.when(first & ~revisit, _HTTP).otherwise("")
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def field(name: str, value: Column, when: Column) -> Column:
        line = F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        return F.coalesce(F.when(when, line), F.lit(""))

    always = F.lit(True)
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation"), always),
        field("WARC-Record-ID", F.when(first, _urn("record_id")).otherwise(F.concat(
            F.substring_index(_urn("record_id"), ">", 1), F.lit("/"), F.col("segment"), F.lit(">"))), always),
        field("WARC-Date", F.lit(stamp), always),
        field("WARC-Target-URI", url, always),
        field("WARC-Segment-Origin-ID", _urn("record_id"), ~first),
        field("WARC-Segment-Number", F.col("segment"), parts),
        field("WARC-Segment-Total-Length", size + len(_HTTP), parts & (F.col("segment") == F.col("segments"))),
        field("WARC-Refers-To", _urn("refers_to"), revisit),
        field("WARC-Profile", F.lit(_SAME_PAYLOAD), revisit),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_sha256"), first),
        # Not part of the format, which lets readers skip fields they do not know.
        field("Payload-Length", size, first),
        field("Content-Type", F.lit("application/http;msgtype=response"), first),
        field("Content-Length", F.octet_length(block) + F.length(http), always),
        F.lit("\r\n"), http)
    cut.select(F.concat(head, block.cast("string")).alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


class _Reader:
    """Lines and bounded blocks of a stream."""

    def __init__(self, stream):
        self.stream, self.held, self.at = stream, b"", 0

    def _more(self) -> bool:
        new = self.stream.read(SEGMENT_BYTES)
        self.held, self.at = self.held[self.at:] + new, 0
        return bool(new)

    def line(self) -> bytes:
        """The next line with its end; empty at the end of the stream."""
        searched = 0
        while (end := self.held.find(b"\n", self.at + searched)) < 0:
            searched = len(self.held) - self.at
            if not self._more():
                end = len(self.held) - 1
                break
        line, self.at = self.held[self.at:end + 1], end + 1
        return line

    def block(self, length: int):
        """``length`` bytes in chunks of at most ``SEGMENT_BYTES``, at least one."""
        while True:
            if self.at == len(self.held) and length and not self._more():
                raise EOFError("the archive ends within a record")
            chunk = self.held[self.at:self.at + min(length, SEGMENT_BYTES)]
            self.at += len(chunk)
            length -= len(chunk)
            yield chunk, not length
            if not length:
                return


def _fields(reader: _Reader) -> tuple[dict[str, str], int]:
    """Header fields by lower-case name, and the bytes they take."""
    fields, size = {}, 0
    while (line := reader.line()).strip():
        size += len(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size + len(line)


def _key(urn: str | None) -> str | None:
    before, after = _ID.split("{}")
    if urn and urn.startswith(before) and urn.endswith(after):
        return urllib.parse.unquote_plus(urn[len(before):-len(after)]) or None
    return urn


def _records(reader: _Reader):
    """One tuple per chunk of each record of a file, in the order of ``CHUNKS``."""
    payload, origin, chunk, total, shown = hashlib.sha256(), None, 0, 0, ()
    while version := reader.line():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields, _ = _fields(reader)
        kind, length = fields.get("warc-type"), int(fields["content-length"])
        digest = fields.get("warc-payload-digest", "").partition("sha256:")[2] or None
        more = kind == "continuation" and fields.get("warc-segment-origin-id") == origin
        if not more:
            payload, origin, chunk, total = hashlib.sha256(), fields.get("warc-record-id"), 0, 0
            shown, declared = (_key(origin), kind, fields.get("warc-target-uri"), _key(fields.get("warc-refers-to"))), digest
        if length and not more and fields.get("content-type", "").startswith("application/http"):
            length -= _fields(reader)[1]
        closed = "warc-segment-number" not in fields or "warc-segment-total-length" in fields
        for data, ends in reader.block(length):
            payload.update(data)
            total += len(data)
            last = ends and closed
            if kind == "revisit":
                size = fields.get("payload-length")
                yield *shown, chunk, data, int(size) if size else None, digest, last, None
            else:
                found = payload.copy().hexdigest()
                yield *shown, chunk, data, total, found, last, found == declared if last and declared else None
            chunk += 1


def read_archive(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """The records of all WARC files under ``path`` (plain or ``.gz``), one row per chunk.

    ``data`` of a record's chunks, in order of ``chunk``, is its payload (NULL without ``with_data``).
    ``payload_bytes`` and ``payload_sha256`` cover the payload up to and with the chunk; a revisit has
    those of the payload it refers to. ``intact`` tells whether a full payload has its declared digest.
    Each file is streamed by one task. Segments of one record must follow each other in one file.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    names = [part.split()[0] for part in CHUNKS.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]

    def run(batches):
        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for uri in batch.column("path").to_pylist():
                stream = open_file(uri, stream=True)
                with gzip.GzipFile(fileobj=stream) if uri.endswith(".gz") else stream as stream:
                    rows, size = [], 0
                    for row in _records(_Reader(stream)):
                        size += 500 + len(row[5]) * with_data
                        rows.append(row if with_data else (*row[:5], None, *row[6:]))
                        if size >= BATCH_BYTES:
                            yield table(rows)
                            rows, size = [], 0
                    if rows:
                        yield table(rows)

    return files.mapInArrow(run, CHUNKS)
