"""Remove passages that already occur earlier in the corpus, found by difference-cover anchors.

A window of ``WINDOW`` words repeats if the same words start earlier. Comparing every
window of a corpus is costly, so short anchors are hashed first, and only at positions
whose remainder modulo ``PERIOD`` lies in a difference cover: wherever two equal windows
start, some anchor inside both sits at a cover position of each. Anchors held by several
documents are then extended: only windows around them are hashed in full and compared.
Exact copies of an earlier document hold nothing else, so they are set aside by a digest first.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from shoplake.llm.batches import RunningHash, WordHashes, offsets_of, ragged, slices, texts_of
from shoplake.operators.joins import join_small, materialize, materialize_counted

WINDOW = 20
# Every difference modulo 13 is one of these minus another; anchor and largest shift fill the window.
PERIOD, COVER, ANCHOR = 13, (0, 1, 3, 9), 8
# Bits of the filter that recalls shared anchors: so many for each, and at most so many in all
# (256 MB). A filter that is too small only names too many.
BITS_PER_ANCHOR, MOST_BITS = 32, 1 << 31

_SECOND_BASE = 0xC2B2AE3D27D4EB4F


class _Words:
    """The words of some texts as hashes, with the windows that lie within one text."""

    def __init__(self, texts: list[bytes], hashes: WordHashes):
        self.split = [t.split() for t in texts]
        self.lengths = np.fromiter(map(len, self.split), np.int64, len(texts))
        self.begin = offsets_of(self.lengths)[:-1]
        self.hashes = hashes.of(self.split)
        self.running = RunningHash(self.hashes)

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start of every window of ``width`` words in the texts that hold ``WINDOW`` words, and its text."""
        counts = np.where(self.lengths >= WINDOW, self.lengths - width + 1, 0)
        return ragged(self.begin, counts), np.repeat(np.arange(len(counts)), counts)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start and text of the anchors at cover positions."""
        start, text = self.starts(ANCHOR)
        covered = np.isin(np.arange(PERIOD), COVER)[(start - self.begin[text]) % PERIOD]
        start, text = start[covered], text[covered]
        return self.running.windows(start, ANCHOR), start, text


def _filter_of(keys: DataFrame) -> np.ndarray:
    """A filter with two bits set for each 64-bit hash in the only column of ``keys``."""
    keys, seen = materialize_counted(keys, "shared-anchors")
    key, bits = keys.columns[0], min(MOST_BITS, 1 << max(6, (BITS_PER_ANCHOR * seen["rows"]).bit_length()))
    place = lambda shift: F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(bits - 1))
    found = (keys.select(F.explode(F.array(place(0), place(32))).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))).alias("bits"))).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return table


def _known(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether both bits of each hash are set."""
    places = [(hashes >> np.uint64(shift)).astype(np.int64) & (64 * len(table) - 1) for shift in (0, 32)]
    return np.logical_and(*[(table[p >> 6] >> (p & 63) & 1).astype(bool) for p in places])


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """The anchors that two documents hold."""
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            for part in slices(batch, "text"):
                anchor, _, text = _Words(texts_of(part), hashes).anchors()
                doc = part.column("doc_id").to_numpy(zero_copy_only=False)[text]
                order = np.lexsort((doc, anchor))
                anchor, doc = anchor[order], doc[order]
                # One row per anchor of the slice, with the smallest and largest document that holds it.
                first = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))
                last = np.append(first[1:], len(anchor))[:len(first)] - 1
                yield pa.RecordBatch.from_arrays([pa.array(anchor[first].view(np.int64)), pa.array(doc[first], pa.int64()),
                                                  pa.array(doc[last], pa.int64())], names=["anchor", "first", "last"])

    schema = StructType([StructField(c, LongType()) for c in ("anchor", "first", "last")])
    return (docs.mapInArrow(run, schema).groupBy("anchor").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .where("first < last").select("anchor"))


def _candidate_windows(docs: DataFrame, anchors: Broadcast) -> DataFrame:
    """Windows (two hashes, document, start) that hold a shared anchor, by the filter ``anchors``."""
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            for part in slices(batch, "text"):
                words = _Words(texts_of(part), hashes)
                anchor, start, text = words.anchors()
                kept = _known(anchors.value, anchor)
                start, text = start[kept], text[kept]
                # Extend each anchor to the windows that hold it within the cover's reach.
                low = np.maximum(start - (PERIOD - 1), words.begin[text])
                high = np.minimum(start, words.begin[text] + words.lengths[text] - WINDOW)
                edges = np.zeros(len(words.hashes) + 1, np.int32)
                real = low <= high
                np.add.at(edges, low[real], 1)
                np.add.at(edges, high[real] + 1, -1)
                window = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
                a = words.running.windows(window, WINDOW)
                text = np.searchsorted(words.begin, window, "right") - 1
                # 95 bits tell windows apart in any corpus.
                b = (RunningHash(words.hashes, _SECOND_BASE).windows(window, WINDOW) >> np.uint64(33)).astype(np.int32)
                doc = part.column("doc_id").to_numpy(zero_copy_only=False)[text]
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b), pa.array(doc, pa.int64()),
                                                  pa.array((window - words.begin[text]).astype(np.int32))], names=["a", "b", "doc_id", "start"])

    schema = StructType([StructField("a", LongType()), StructField("b", IntegerType()), StructField("doc_id", LongType()), StructField("start", IntegerType())])
    return docs.mapInArrow(run, schema)


def _repeated_starts(docs: DataFrame) -> DataFrame:
    """Per document, the packed starts of the windows that a document with a smaller id holds."""
    anchors = docs.sparkSession.sparkContext.broadcast(_filter_of(_shared_anchors(docs)))
    windows = materialize(_candidate_windows(docs, anchors), "windows")
    first = (windows.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").select("a", "b", "first"))
    later = windows.join(materialize(first, "first-windows"), ["a", "b"]).where("doc_id > first").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))

    def pack(batches):
        for batch in batches:
            packed = [np.packbits(np.bincount(starts).astype(bool)).tobytes() for starts in
                      (np.asarray(s.values) for s in batch.column("starts"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], names=["doc_id", "_starts"])

    return materialize(later.mapInArrow(pack, StructType([StructField("doc_id", LongType()), StructField("_starts", BinaryType())])), "repeats")


def remove_repeats(docs: DataFrame, broadcast_rows: int = 500_000) -> DataFrame:
    """``docs`` without the words of repeated windows: new ``text``, ``n_words`` and ``n_removed``.

    A word goes if a window of ``WINDOW`` words that covers it also starts earlier: in a
    document with a smaller ``doc_id``, or earlier in the same document. Windows are judged
    on the input. Words are runs of anything but ASCII white space; the kept ones are
    joined by single spaces. NULL texts become empty. Rows that share a ``doc_id``, and rows
    without one, are only compared with documents of other ids and with themselves. Columns
    named like the new ones, in any case, are replaced.
    """
    fields = [StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]
    order = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    # Other columns ride along in one, where no name of theirs can clash.
    others = F.struct(F.lit(0).alias("none"), *[docs[c] for c in order if c not in ("doc_id", "text")])
    docs, digest = docs.select("doc_id", "text", others.alias("others")), F.md5("text")
    copied = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL").groupBy(digest.alias("_digest"))
              .agg(F.min("doc_id").alias("_original"), F.max("doc_id").alias("_last")).where("_original < _last").drop("_last"))
    held = join_small(docs.withColumn("_digest", digest), copied, "_digest", "left", max_rows=broadcast_rows)
    held = held.withColumn("_copy", F.coalesce(F.col("doc_id") > F.col("_original"), F.lit(False)))
    compared = held.where("doc_id IS NOT NULL AND text IS NOT NULL AND NOT _copy").select("doc_id", "text")
    marked = join_small(held, _repeated_starts(compared), "doc_id", "left", max_rows=broadcast_rows)
    done = _without_words(marked.select(*docs.columns, "_copy", "_starts"), fields)
    return done.select(*[F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in order], "n_words", "n_removed")


def _without_words(marked: DataFrame, fields: list[StructField]) -> DataFrame:
    shown = [f for f in marked.schema if f.name not in {"_copy", "_starts", *[x.name for x in fields]}]

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            for part in slices(batch, "text"):
                words = _Words(texts_of(part), hashes)
                start, text = words.starts(WINDOW)
                repeated = np.zeros(len(words.hashes) + 1, bool)
                # Within one document: all but the first of equal windows.
                a = words.running.windows(start, WINDOW)
                order = np.lexsort((start, a, text))
                again = np.flatnonzero((np.diff(a[order]) == 0) & (np.diff(text[order]) == 0)) + 1
                repeated[start[order[again]]] = True
                repeated[start[part.column("_copy").to_numpy(zero_copy_only=False)[text]]] = True
                for begin, packed, copy in zip(words.begin, part.column("_starts").to_pylist(), part.column("_copy").to_pylist()):
                    if packed and not copy:
                        repeated[begin + np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))] = True
                edges = np.zeros(len(repeated) + WINDOW, np.int32)
                begins = np.flatnonzero(repeated)
                edges[begins] += 1
                edges[begins + WINDOW] -= 1
                keep = np.cumsum(edges)[:len(words.hashes)] == 0
                kept = offsets_of(keep)[offsets_of(words.lengths)]
                texts = [b" ".join(compress(w, keep[b:b + len(w)].tolist())) if k < len(w) else b" ".join(w)
                         for w, b, k in zip(words.split, words.begin, np.diff(kept))]
                results = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words.lengths), pa.array(words.lengths - np.diff(kept))]
                yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in shown], *results], names=[*[f.name for f in shown], *[f.name for f in fields]])

    return marked.mapInArrow(run, StructType([*shown, *fields]))
