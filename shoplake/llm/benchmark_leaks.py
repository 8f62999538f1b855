"""Find passages of benchmark items in whole documents.

Every window of a document that is as long as an item and shares a word shingle with it
gets a SimHash fingerprint. Fingerprints within ``RADIUS`` bits of an item's are found
through eight one-byte blocks: of two fingerprints that close, at least one block differs
in two bits at most. An exact shingle similarity, plain or weighted, then verifies each
candidate.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from shoplake.llm.batches import RunningHash, WordHashes, mixed, offsets_of, ragged, with_results
from shoplake.operators.joins import materialize, materialize_counted

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 20        # below 8 blocks * 3 bits, so that no fingerprint within it is missed
# An item of fewer different words occurs in documents that have nothing to do with it.
LEAST_WORDS = 8
# One pass over the documents looks for so many items, or items of so many characters, at most.
ITEMS_AT_ONCE = 20_000
CHARACTERS_AT_ONCE = 1 << 24
SHINGLES_AT_ONCE = 1 << 15  # fingerprinting takes about 1 kB of memory for each

_BITS = np.array([bin(v).count("1") for v in range(256)], np.uint8)
_MARKS = bytes(c for c in range(128) if not chr(c).isalnum())


def _plain(word: bytes) -> bytes:
    """A word without ASCII marks and case."""
    return word.translate(None, _MARKS).lower()


def _fingerprints(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SimHash of each run of shingles as eight bytes."""
    signs = np.unpackbits(mixed(shingles).view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32) * 2 - 1
    return np.packbits(np.add.reduceat(signs * weights[:, None], starts, axis=0) > 0, axis=1)


def _words_of(text: bytes, hashes: WordHashes) -> np.ndarray:
    words = hashes.of([text.split()])
    return words[words > 0]


def _shingles_of(words: np.ndarray) -> np.ndarray:
    """The shingles of an item; one with few words is a single shingle."""
    width = min(len(words), SHINGLE_WORDS)
    return RunningHash(words).windows(np.arange(len(words) - width + 1), width) if width else words


def _measured(benchmark: DataFrame) -> DataFrame:
    """Each item with a digest of its words, the number of different ones, and its shingles."""
    def make():
        hashes = WordHashes(_plain)

        def work(texts: list[bytes]) -> list[pa.Array]:
            words = [_words_of(t, hashes) for t in texts]
            return [pa.array(np.array([xxh3_64_intdigest(w.tobytes()) for w in words], np.uint64).view(np.int64)),
                    pa.array([len(np.unique(w)) for w in words], pa.int64()),
                    pa.array([np.unique(_shingles_of(w)).view(np.int64) for w in words], pa.list_(pa.int64()))]
        return work
    fields = [StructField("words", LongType()), StructField("different_words", LongType()), StructField("shingles", ArrayType(LongType()))]
    return with_results(benchmark.select("item_id", "text").distinct(), "text", fields, make)


def items_left_out(benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The items that ``find_leaks`` does not look for: without an id, or with too few different words."""
    return _measured(benchmark).where(F.col("item_id").isNull() | (F.col("different_words") < least_words)).select("item_id", "text", "different_words")


def _with_shared_shingles(items: DataFrame) -> DataFrame:
    """``item_id``, ``text`` and ``shared``: the item's shingles that other texts hold, with the number of those texts."""
    held = items.select("words", F.explode("shingles").alias("shingle")).distinct()
    uses = held.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = held.join(uses, "shingle").groupBy("words").agg(F.collect_list(F.struct("shingle", "texts")).alias("shared"))
    return items.join(shared, "words", "left").select("item_id", "text", "shared")


def _blocks(items: DataFrame) -> Iterator[tuple[list[tuple[int, str]], dict[int, float]]]:
    """Items in blocks of bounded size, each with the weights of its shared shingles: one by the number of texts."""
    block, weight, size = [], {}, 0
    for row in items.toLocalIterator():
        if block and (len(block) == ITEMS_AT_ONCE or size + len(row.text) > CHARACTERS_AT_ONCE):
            yield block, weight
            block, weight, size = [], {}, 0
        block.append((row.item_id, row.text))
        weight.update((s.shingle % (1 << 64), 1 / s.texts) for s in row.shared or [])
        size += len(row.text)
    yield block, weight


class _Fingerprints:
    """Items by fingerprint block."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        # blocks[b][v]: the items whose block b differs from v in two bits at most.
        self.blocks = [[np.flatnonzero(_BITS[prints[:, b] ^ v] <= 2) for v in range(256)] for b in range(8)]

    def near(self, fingerprint: np.ndarray) -> np.ndarray:
        """Items whose fingerprints differ in ``RADIUS`` bits at most."""
        found = np.unique(np.concatenate([self.blocks[b][v] for b, v in enumerate(fingerprint)]))
        return found[_BITS[self.prints[found] ^ fingerprint].sum(axis=1) <= RADIUS]


class ItemIndex:
    """Benchmark items by shingle and by fingerprint; ``weight`` holds those of their shingles that several texts of the benchmark share."""

    def __init__(self, items: list[tuple[int, str]], weight: dict[int, float]):
        hashes = WordHashes(_plain)
        words = [(i, h) for i, t in items for h in [_words_of(t.encode(), hashes)] if len(h)]
        self.ids = np.array([i for i, _ in words], np.int64)
        self.lengths = np.array([len(h) for _, h in words], np.int64)
        self.widths = np.minimum(self.lengths, SHINGLE_WORDS)
        shingles = [_shingles_of(h) for _, h in words]
        sizes = [len(s) for s in shingles]
        every = np.concatenate([np.empty(0, np.uint64), *shingles])
        owner, place = np.repeat(np.arange(len(words)), sizes), ragged(np.zeros(len(sizes), np.int64), sizes)
        order = np.argsort(every, kind="stable")
        self.known, first, uses = np.unique(every[order], return_index=True, return_counts=True)
        self.first, self.uses, self.owner, self.place = first, uses, owner[order], place[order]
        # A shingle shared by many items says little about any of them.
        self.weight = weight
        self.item_shingles = [Counter(s.tolist()) for s in shingles]
        self.coarse = np.zeros(1 << 20, bool)
        self.coarse[(self.known >> np.uint64(44)).astype(np.int64)] = True
        self.fingerprints = [_Fingerprints(p) for p in self.prints(every, offsets_of(sizes)[:-1])] if len(words) else []

    def prints(self, shingles: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """Fingerprints of each run of shingles: with equal weights, which no shared text can sway, and weighted."""
        return [_fingerprints(shingles, w, starts) for w in (np.ones(len(shingles), np.float32), self.weights(shingles))]

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        return np.array([self.weight.get(s, 1.0) for s in shingles.tolist()], np.float32)

    def seeds(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of shingles that an item holds, and their ranks among the known ones."""
        near = np.flatnonzero(self.coarse[(shingles >> np.uint64(44)).astype(np.int64)])
        rank = np.minimum(np.searchsorted(self.known, shingles[near]), len(self.known) - 1)
        same = self.known[rank] == shingles[near]
        return near[same], rank[same]

    def near(self, prints: tuple[np.ndarray, ...]) -> np.ndarray:
        """Items near to a window by either fingerprint."""
        return np.unique(np.concatenate([f.near(p) for f, p in zip(self.fingerprints, prints)]))

    def similarity(self, window: Counter, item: int) -> float:
        """The Jaccard similarity with an item, plain or weighted, whichever is larger.

        What the item does not hold weighs as much as the item's own shingles on average:
        one edited word must not outweigh matching text that other items share, and other
        items of the same block must not sway the result.
        """
        other = self.item_shingles[item]
        size, total = other.total(), sum(self.weight.get(s, 1.0) * n for s, n in other.items())
        same, shared, strange = 0, 0.0, 0.0
        for s, n in window.items():
            both = min(n, other[s])
            same += both
            shared += self.weight.get(s, 1.0) * both
            strange += total / size * (n - both)
        return max(same / (size + window.total() - same), shared / (total + strange))


def _leaks_in(texts: list[bytes], hashes: WordHashes, index: ItemIndex) -> list[list[dict]]:
    found: list[dict[int, tuple[float, int]]] = [{} for _ in texts]
    split = [t.split() for t in texts]
    raw = hashes.of(split)
    doc = np.repeat(np.arange(len(texts)), list(map(len, split)))
    origin = ragged(np.zeros(len(texts), np.int64), list(map(len, split)))
    real = raw > 0
    raw, doc, origin = raw[real], doc[real], origin[real]
    begin = np.searchsorted(doc, np.arange(len(texts)))
    end = np.searchsorted(doc, np.arange(len(texts)), "right")
    running = RunningHash(raw)
    for width in np.unique(index.widths):
        starts = np.arange(max(0, len(raw) - width + 1))
        starts = starts[doc[starts] == doc[starts + width - 1]]
        shingles = running.windows(starts, width)
        hit, rank = index.seeds(shingles)
        at = ragged(index.first[rank], index.uses[rank])
        item, position = index.owner[at], np.repeat(starts[hit], index.uses[rank]) - index.place[at]
        fits = index.widths[item] == width
        item, position, owner = item[fits], position[fits], doc[np.repeat(starts[hit], index.uses[rank])[fits]]
        length = np.minimum(index.lengths[item], end[owner] - begin[owner])
        position = np.clip(position, begin[owner], end[owner] - length)
        windows = np.unique(np.stack([position, length], axis=1), axis=0)
        filled = np.cumsum(windows[:, 1]) // SHINGLES_AT_ONCE
        for some in np.split(windows, np.flatnonzero(np.diff(filled)) + 1):
            if not len(some):
                continue
            counts = some[:, 1] - width + 1
            held = running.windows(ragged(some[:, 0], counts), width)
            cuts = offsets_of(counts)
            prints = zip(*index.prints(held, cuts[:-1]))
            for (position, _), both, a, b in zip(some, prints, cuts[:-1], cuts[1:]):
                window = None
                for item in index.near(both):
                    window = window or Counter(held[a:b].tolist())
                    alike = index.similarity(window, item)
                    best = found[doc[position]]
                    if alike >= SIMILARITY and alike > best.get(item, (0.0, 0))[0]:
                        best[item] = (alike, int(origin[position]))
    return [[{"item_id": int(index.ids[i]), "first_word": at, "similarity": alike} for i, (alike, at) in sorted(best.items())] for best in found]


def _look_for(docs: DataFrame, column: str, block) -> DataFrame:
    """``docs`` with the ``leaks`` of one broadcast block of items."""
    leak = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("similarity", pa.float64())]))
    fields = ArrayType(StructType([StructField("item_id", LongType()), StructField("first_word", LongType()), StructField("similarity", DoubleType())]))

    def make():
        hashes, index = WordHashes(_plain), ItemIndex(*block.value)
        return lambda texts: [pa.array(_leaks_in(texts, hashes, index) if len(index.ids) else [[]] * len(texts), leak)]
    return with_results(docs, column, [StructField("leaks", fields)], make)


def find_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with ``leaks``: for each benchmark item found, its id, first word and similarity.

    Words are compared without case and ASCII marks; shingles take five words, or the whole
    item if it is shorter. Items that are near copies of each other are all found. Items of
    fewer than ``least_words`` different words match nothing; ``items_left_out`` lists them,
    and their number is logged. A large benchmark is compared in blocks of items, each in a
    pass of its own, so that no worker holds more than one block. NULL and empty texts have
    no leaks.
    """
    usable = (F.col("item_id").isNotNull() & (F.col("different_words") >= least_words))
    measured, counts = materialize_counted(_measured(benchmark), "benchmark-items", usable=F.count_if(usable))
    if counts["usable"] < counts["rows"]:
        logging.getLogger(__name__).warning("%d benchmark items have no id or too few different words to be looked for", counts["rows"] - counts["usable"])
    context, found, block = docs.sparkSession.sparkContext, None, None
    earlier = "earlier_leaks"
    while earlier in {c.lower() for c in docs.columns}:
        earlier += "_"
    for items in _blocks(materialize(_with_shared_shingles(measured.where(usable)), "benchmark-shingles")):
        if block is None:
            block = context.broadcast(items)
            found = _look_for(docs, column, block)
            continue
        before = materialize(found, "leaks-so-far")
        block.destroy()
        block = context.broadcast(items)
        found = (_look_for(before.withColumnRenamed("leaks", earlier), column, block)
                 .withColumn("leaks", F.array_sort(F.concat(earlier, "leaks"))).drop(earlier))
    return found
