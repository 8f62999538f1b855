"""Group documents whose word n-gram sets have a high Jaccard similarity.

The n-grams have a global order, rare ones first. Two similar sets must share an n-gram
among the first few of each, so only documents that do are compared. For a comparison the
order of n-gram hashes is cut into fragments: each fragment's overlap is counted on its
own and the counts are summed per pair.

Pairs are not spelled out within groups. Documents with equal sets are one class. In each
list of documents that share a rare n-gram, all are compared with one hub, the document
with the fewest rarer n-grams, which is closest to what the others were made from. Only
pairs that these links leave in different groups are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from shoplake.llm.batches import RunningHash, WordHashes, mixed, offsets_of, ragged, slices, texts_of
from shoplake.llm.components import connected_components
from shoplake.operators.joins import join_small, materialize

FRAGMENTS = 4
# Counters that estimate how common an n-gram is; more of them tell finer apart in larger corpora.
COUNTERS = 1 << 20
_COUNTERS_PER_ROW = 1024
# Cells of the small histogram that rules out most pairs before their texts are compared.
CELLS = 256


class _NgramSets:
    """The distinct n-grams of each text, in the order of their hashes."""

    def __init__(self, texts: list[bytes], hashes: WordHashes, words: int):
        split = [t.lower().split() for t in texts]
        lengths = np.fromiter(map(len, split), np.int64, len(texts))
        begin = offsets_of(lengths)[:-1]
        counts = np.where(lengths >= words, lengths - words + 1, np.minimum(lengths, 1))
        width = np.repeat(np.minimum(lengths, words), counts)
        every = RunningHash(hashes.of(split)).windows(ragged(begin, counts), width)
        cuts = offsets_of(counts)
        for a, b in zip(cuts[:-1], cuts[1:]):
            every[a:b].sort()
        new = np.ones(len(every), bool)
        new[1:] = every[1:] != every[:-1]
        new[cuts[:-1][counts > 0]] = True
        self.values = every[new]
        self.sizes = np.diff(offsets_of(new)[cuts])
        self.cuts = offsets_of(self.sizes)

    def sums(self, salt: int) -> np.ndarray:
        """An order-free 64-bit digest of each set."""
        total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(self.values ^ np.uint64(salt)))])
        return (total[self.cuts[1:]] - total[self.cuts[:-1]]).view(np.int64)

    def each(self) -> Iterator[np.ndarray]:
        return (self.values[a:b] for a, b in zip(self.cuts[:-1], self.cuts[1:]))

    def histograms(self) -> list[bytes]:
        """How many n-grams of each set fall into each cell, up to 255."""
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        cells = owner * CELLS + (self.values >> np.uint64(40)).astype(np.int64) % CELLS
        counts = np.minimum(np.bincount(cells, minlength=len(self.sizes) * CELLS), 255).astype(np.uint8)
        return [row.tobytes() for row in counts.reshape(-1, CELLS)]


def _overlap(one: np.ndarray, two: np.ndarray) -> int:
    """How many values two arrays without repeats share."""
    both = np.sort(np.concatenate([one, two]))
    return np.count_nonzero(both[1:] == both[:-1])


def _counter_of(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams & np.uint64(COUNTERS - 1)).astype(np.int64)


def _profile(docs: DataFrame, words: int) -> DataFrame:
    """A row per document with its set's size and digest; and, per task, rows of n-gram counters."""
    schema = StructType([*[StructField(c, LongType()) for c in ("doc_id", "size", "a", "b")], StructField("histogram", BinaryType()),
                         StructField("counter_row", IntegerType()), StructField("counters", BinaryType())])

    def run(batches):
        hashes, counters = WordHashes(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _NgramSets(texts_of(part), hashes, words)
                counters += np.bincount(_counter_of(sets.values), minlength=COUNTERS)
                empty = [pa.nulls(part.num_rows, t) for t in (pa.int32(), pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets.sizes), pa.array(sets.sums(1)), pa.array(sets.sums(2)),
                                                  pa.array(sets.histograms(), pa.binary()), *empty],
                                                 names=schema.names)
        if counters.any():
            rows = counters.reshape(-1, _COUNTERS_PER_ROW)
            yield pa.RecordBatch.from_arrays([*[pa.nulls(len(rows), pa.int64())] * 4, pa.nulls(len(rows), pa.binary()), pa.array(np.arange(len(rows), dtype=np.int32)),
                                              pa.array([r.astype("<u4").tobytes() for r in rows], pa.binary())], names=schema.names)

    return materialize(docs.select("doc_id", "text").mapInArrow(run, schema), "ngram-profile")


def _commonness(profile: DataFrame) -> np.ndarray:
    """One byte per counter: the power of two below the uses of its n-grams over all documents."""
    schema = StructType([StructField("counter_row", IntegerType()), StructField("levels", BinaryType())])

    def level(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, "<u4").astype(np.int64) for c in table.column("counters").to_pylist())
        levels = np.log2(np.maximum(total, 1)).astype(np.uint8)
        return pa.table({"counter_row": table.column("counter_row")[:1], "levels": pa.array([levels.tobytes()], pa.binary())})

    rows = (profile.where("counter_row IS NOT NULL").select("counter_row", "counters")
            .groupBy("counter_row").applyInArrow(level, schema).toArrow())
    levels = np.zeros((COUNTERS // _COUNTERS_PER_ROW, _COUNTERS_PER_ROW), np.uint8)
    for row, packed in zip(rows.column("counter_row").to_pylist(), rows.column("levels").to_pylist()):
        levels[row] = np.frombuffer(packed, np.uint8)
    return levels.ravel()


def _rarest(docs: DataFrame, levels: np.ndarray, words: int, percent: int) -> DataFrame:
    """The n-grams among which a set must share one with any similar set, with their places in its order."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)
    schema = StructType([StructField("ngram", LongType()), StructField("doc_id", LongType()),
                         StructField("place", IntegerType()), StructField("size", IntegerType())])

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _NgramSets(texts_of(part), hashes, words)
                # Common n-grams go last; within a level the hash decides.
                level = shared.value[_counter_of(sets.values)]
                taken = sets.sizes - -(-percent * sets.sizes // 100) + np.minimum(sets.sizes, 1)
                picks = [a + np.argsort(level[a:b], kind="stable")[:n] for a, b, n in zip(sets.cuts[:-1], sets.cuts[1:], taken)]
                picks = np.concatenate(picks)
                text = np.repeat(np.arange(part.num_rows), taken)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sets.values[picks].view(np.int64)), part.column("doc_id").take(pa.array(text)),
                     pa.array(ragged(np.zeros(len(taken), np.int64), taken).astype(np.int32)), pa.array(sets.sizes[text].astype(np.int32))],
                    names=schema.names)

    return materialize(docs.select("doc_id", "text").mapInArrow(run, schema), "rare-ngrams")


def _may_link(size: Column, place: Column, other_size: Column, other_place: Column, percent: int) -> Column:
    """Whether sets that share the n-grams at these places can still reach the similarity."""
    most = 1 + F.least(size - place, other_size - other_place) - 1
    return most * (100 + percent) >= percent * (size + other_size)


def _possible(pairs: DataFrame, profile: DataFrame, percent: int) -> DataFrame:
    """The pairs whose histograms leave room for the similarity; no similar pair is lost.

    Two sets differ in at least as many n-grams as their cell counts do.
    """
    side = lambda end: profile.select(F.col("doc_id").alias(end), F.col("size").alias(f"size_{end}"), F.col("histogram").alias(f"cells_{end}"))
    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])

    def run(batches):
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16) for c in ("cells_a", "cells_b"))
            total = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            most = total - np.abs(one - two).sum(axis=1)  # twice the largest possible overlap
            yield batch.select(["a", "b"]).filter(pa.array(most * (100 + percent) >= 2 * percent * total))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "size_a", "size_b", "cells_a", "cells_b").mapInArrow(run, schema)


def _linked(pairs: DataFrame, docs: DataFrame, profile: DataFrame, words: int, percent: int, max_rows: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough, by overlaps counted per fragment.

    Texts travel to the comparison, as they are smaller than their sets of n-gram hashes.
    """
    pairs = materialize(_possible(pairs.select("a", "b").distinct(), profile, percent).distinct(), "candidates")
    schema = StructType([StructField("a", LongType()), StructField("b", LongType()),
                         *[StructField(c, IntegerType()) for c in ("fragment", "size_a", "size_b", "shared")]])
    limits = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS)

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            for part in slices(batch, "text_a"):
                one, two = (_NgramSets(texts_of(part, c), hashes, words) for c in ("text_a", "text_b"))
                shared = np.zeros((part.num_rows, FRAGMENTS), np.int32)
                for row, pair in zip(shared, zip(one.each(), two.each())):
                    row[:] = [_overlap(*parts) for parts in zip(*[np.split(s, np.searchsorted(s, limits)) for s in pair])]
                wide = lambda values: pa.array(np.repeat(values, FRAGMENTS).astype(np.int32))
                rows = pa.array(np.repeat(np.arange(part.num_rows), FRAGMENTS))
                yield pa.RecordBatch.from_arrays(
                    [part.column("a").take(rows), part.column("b").take(rows), pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), part.num_rows)),
                     wide(one.sizes), wide(two.sizes), pa.array(shared.ravel())], names=schema.names)

    # Few documents are compared: theirs are the only texts that move.
    ends = materialize(pairs.select("b").distinct(), "hubs-compared")
    text_a = join_small(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), pairs, "a", "inner", max_rows)
    text_b = join_small(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), ends, "b", "left_semi", max_rows)
    partial = text_a.join(text_b.hint("merge"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, schema)
    # Rows that share an id must not count a fragment twice.
    once = partial.groupBy("a", "b", "fragment").agg(*[F.max(c).alias(c) for c in ("size_a", "size_b", "shared")])
    overlap = once.groupBy("a", "b").agg(F.max("size_a").alias("size_a"), F.max("size_b").alias("size_b"), F.sum("shared").alias("shared"))
    return materialize(overlap.where(F.col("shared") * 100 >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))).select("a", "b"), "similar")


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80, max_rows: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document with an id.

    Two documents link when their sets of ``words``-word n-grams (A-Z lower-cased, words
    being runs of anything but ASCII white space) have a Jaccard similarity of ``percent``
    or more; ``component_id`` is the smallest id reachable over links. A shorter text is one
    n-gram; empty and NULL texts have none and link with nothing. Rows repeated with the same
    id are one document; rows without an id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    profile = _profile(docs, words)
    sets = profile.where("doc_id IS NOT NULL").select("doc_id", "size", "a", "b", "histogram")
    classes = materialize(sets.where("size > 0").groupBy("size", "a", "b").agg(F.min("doc_id").alias("class_id")), "equal-sets")
    members = materialize(sets.join(classes, ["size", "a", "b"], "left")
                          .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("class_id", "doc_id").alias("class_id")), "members")
    single = join_small(docs, members.where("class_id != doc_id").select("doc_id"), "doc_id", "left_anti", max_rows)

    rare = _rarest(single, _commonness(profile), words, percent)
    repeated = materialize(rare.groupBy("ngram").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                           .where("low < high").select("ngram"), "repeated-ngrams")
    listed = materialize(rare.join(repeated, "ngram", "left_semi"), "shared-ngrams")
    # The hub stands first where the n-gram has the fewest rarer ones before it; ids settle ties.
    rank = F.col("place") * F.lit(1 << 40) + F.pmod("doc_id", F.lit(1 << 40))
    hubs = materialize(listed.groupBy("ngram").agg(F.min_by("doc_id", rank).alias("hub"), F.min_by("place", rank).alias("hub_place"),
                                                   F.min_by("size", rank).alias("hub_size")), "hubs")
    to_hub = listed.join(hubs, "ngram").where("doc_id != hub").where(_may_link(F.col("size"), F.col("place"), F.col("hub_size"), F.col("hub_place"), percent))
    links = _linked(to_hub.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")), docs, sets, words, percent, max_rows)

    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = materialize(listed.select("ngram", "doc_id", "place", "size").join(groups, "doc_id", "left")
                         .withColumn("component", F.coalesce("component", "doc_id")), "grouped-ngrams")
    mixed_lists = (placed.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("size").alias("smallest"))
                   .where("low < high").select("ngram", "smallest"))
    # A set that could not even reach the smallest of its list is out: lists of common boilerplate shrink before they are joined.
    reach = (F.col("size") - F.col("place")) * (100 + percent) >= percent * (F.col("size") + F.col("smallest"))
    rest = materialize(placed.join(mixed_lists, "ngram").where(reach).drop("smallest"), "mixed-ngrams")
    one, two = rest.alias("one"), rest.alias("two")
    across = one.join(two, (F.col("one.ngram") == F.col("two.ngram")) & (F.col("one.component") < F.col("two.component"))
                      & _may_link(F.col("one.size"), F.col("one.place"), F.col("two.size"), F.col("two.place"), percent))
    more = _linked(across.select(F.col("one.doc_id").alias("a"), F.col("two.doc_id").alias("b")), docs, sets, words, percent, max_rows)

    final = connected_components(links.union(more)).withColumnRenamed("node", "class_id")
    return members.join(final, "class_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
