"""Phrases whose words belong together, counted with one FM-index per shard of the texts.

Each task turns its texts into word ids and indexes about ``SHARD_WORDS`` of them at a time.
In an FM-index all places of a phrase form one interval, and the Burrows-Wheeler transform
lists the words beside them; with an index of the reversed text as well, a phrase can grow at
either end. Counts of all shards are summed by Spark. Single words and pairs come first: a
longer phrase can only be frequent if its pairs are, so the second pass grows only those.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from xxhash import xxh3_64_intdigest

from shoplake.llm.batches import mixed, offsets_of, ragged, slices, texts_of
from shoplake.operators.joins import SmallSide, join_small, materialize_counted

SHARD_WORDS = 500_000
BATCH_ROWS = 50_000
# Bits of the filter of frequent pairs: so many per pair, and at most so many in all (128 MB).
BITS_PER_PAIR, MOST_BITS = 16, 1 << 30
# Largest table of frequent phrases that is broadcast.
BROADCAST_PHRASES = 500_000

# Characters that end a piece of text; no phrase reaches over them. No UTF-8 text holds byte 255.
PIECE_ENDS, _END = b".,;:!?\n\x0b\x0c\r", b"\xff"
_LETTERS = bytes.maketrans(bytes(range(65, 91)) + PIECE_ENDS, bytes(range(97, 123)) + _END * len(PIECE_ENDS))

_COUNTS = StructType([StructField("lang", StringType()), StructField("phrase", StringType()), StructField("count", LongType())])


class PhraseIndex:
    """FM-index of word ids in both directions, sorted only as deep as the phrases asked for.

    A phrase is an interval of ``size`` suffixes from ``low`` in the index of the text, and of as
    many from ``back`` in the index of the reversed text.
    """

    def __init__(self, ids: np.ndarray, symbols: int):
        self.ids, self.symbols = ids, symbols
        self.sizes = np.bincount(ids, minlength=symbols)
        self.first = offsets_of(self.sizes)[:-1]

    def _transform(self, ids: np.ndarray, depth: int) -> np.ndarray:
        """The word before each suffix, suffixes sorted by their first ``depth`` words."""
        words = [np.roll(ids, -i) for i in range(depth)]
        if self.symbols ** depth < 2 ** 63:
            key = words[0]
            for word in words[1:]:
                key = key * self.symbols + word
            order = np.argsort(key)
        else:
            order = np.lexsort(words[::-1])
        return ids[order - 1]

    @cached_property
    def shallow(self) -> np.ndarray:
        return self._transform(self.ids, 1)

    @cached_property
    def before(self) -> np.ndarray:
        return self._transform(self.ids, 3)

    @cached_property
    def after(self) -> np.ndarray:
        return self._transform(self.ids[::-1], 2)

    def beside(self, transform: np.ndarray, low: np.ndarray, size: np.ndarray):
        """Every word beside each interval: interval, word, count, and how many suffixes have smaller words there."""
        interval = np.repeat(np.arange(len(low)), size)
        pair, count = np.unique(interval * self.symbols + transform[ragged(low, size)], return_counts=True)
        interval, word = np.divmod(pair, self.symbols)
        smaller = np.cumsum(count) - count - offsets_of(size)[interval]
        inside = word > 0
        return interval[inside], word[inside], count[inside], smaller[inside]

    def pairs(self, transform: np.ndarray):
        """Every pair of words: first, second, count, and the pair's start in the reversed index."""
        second, first, count, smaller = self.beside(transform, self.first[1:], self.sizes[1:])
        return first, second + 1, count, self.first[second + 1] + smaller

    def low_of_pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Start of each pair in the forward index: how often ``first`` precedes an earlier suffix."""
        ranks = np.sort(self.before * len(self.ids) + np.arange(len(self.ids)))
        return np.searchsorted(ranks, first * len(self.ids) + self.first[second])


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _pair_places(lang: str, first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    """The filter's bit for each pair of word hashes in a language."""
    seed = np.uint64(xxh3_64_intdigest(lang))
    return (mixed(mixed(first ^ seed) + second) & np.uint64(bits - 1)).astype(np.int64)


def _numbered(held: dict[str, list[pa.Array]]):
    """Each language's word ids, and its words by id. Id 0 ends a piece and has no word."""
    for lang, parts in held.items():
        encoded = pa.concat_arrays([pa.array([_END]), *parts]).dictionary_encode()
        yield lang, encoded.indices.to_numpy()[1:].astype(np.int64), pa.concat_arrays([pa.array([b""]), encoded.dictionary[1:]])


def _shards(batches):
    """Languages with their word ids and the words themselves, about ``SHARD_WORDS`` words at a time."""
    held, total = defaultdict(list), 0
    for batch in batches:
        for part in slices(batch, "text"):
            by_lang = defaultdict(list)
            for lang, text in zip(part.column("lang").to_pylist(), texts_of(part)):
                by_lang[lang].append(text)
            for lang, texts in by_lang.items():
                words = (_END.join(texts) + _END).translate(_LETTERS).replace(_END, b" " + _END + b" ").split()
                held[lang].append(pa.array(words, pa.binary()))
                total += len(words)
            if total >= SHARD_WORDS:
                yield from _numbered(held)
                held, total = defaultdict(list), 0
    yield from _numbered(held)


def _rows(lang: str, words: pa.Array, phrases: list[np.ndarray], count: np.ndarray):
    """Counted phrases in batches of ``BATCH_ROWS``."""
    for start in range(0, len(count), BATCH_ROWS):
        some = slice(start, start + BATCH_ROWS)
        text = pc.binary_join_element_wise(*[words.take(pa.array(ids[some])) for ids in phrases], pa.scalar(b" ", pa.binary()))
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(text)), text.cast(pa.string()), pa.array(count[some], pa.int64())], names=_COUNTS.fieldNames())


def _count_words_and_pairs(batches):
    for lang, ids, words in _shards(batches):
        index = PhraseIndex(ids, len(words))
        seen = np.flatnonzero(index.sizes[1:]) + 1
        # The empty phrase stands for all words.
        yield from _rows(lang, words, [np.append(seen, 0)], np.append(index.sizes[seen], index.sizes[1:].sum()))
        first, second, count, _ = index.pairs(index.shallow)
        yield from _rows(lang, words, [first, second], count)


def _count_longer(frequent: Broadcast, bits: int):
    def run(batches):
        table = frequent.value
        for lang, ids, words in _shards(batches):
            index, hashes = PhraseIndex(ids, len(words)), _word_hashes(words.to_pylist())

            def kept(left, right):
                place = _pair_places(lang, hashes[left], hashes[right], bits)
                return np.flatnonzero(table[place >> 6] >> (place & 63) & 1)

            first, second, count, back = index.pairs(index.before)
            some = kept(first, second)
            first, second, count, back = first[some], second[some], count[some], back[some]
            low = index.low_of_pairs(first, second)
            # Grow to the right in the reversed index; the forward interval shrinks with it.
            pair, third, size, smaller = index.beside(index.after, back, count)
            some = kept(second[pair], third)
            pair, third, size, low = pair[some], third[some], size[some], (low[pair] + smaller)[some]
            yield from _rows(lang, words, [first[pair], second[pair], third], size)
            # Grow to the left in the forward index.
            triple, zeroth, count, _ = index.beside(index.before, low, size)
            some = kept(zeroth, first[pair[triple]])
            triple, zeroth, count = triple[some], zeroth[some], count[some]
            yield from _rows(lang, words, [zeroth, first[pair[triple]], second[pair[triple]], third[triple]], count)
    return run


def _filter_of(pairs: DataFrame, bits: int) -> np.ndarray:
    """A filter with one bit set for each pair in ``pairs`` (``lang``, ``phrase``)."""
    def run(batches):
        for batch in batches:
            by_lang = defaultdict(list)
            for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()):
                by_lang[lang] += phrase.encode().split(b" ")
            for lang, words in by_lang.items():
                hashes = _word_hashes(words)
                yield pa.RecordBatch.from_arrays([pa.array(_pair_places(lang, hashes[::2], hashes[1::2], bits))], names=["bit"])

    shifted = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))
    found = (pairs.select("lang", "phrase").mapInArrow(run, "bit long").groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(shifted).alias("bits")).toArrow())
    table = np.zeros(max(1, bits // 64), np.int64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return table


def count_phrases(docs: DataFrame, min_count: int = 30) -> DataFrame:
    """``lang``, ``phrase``, ``words``, ``count`` of all phrases of up to four words that occur ``min_count`` times.

    ``docs`` holds ``text`` and ``lang`` (NULL: ``und``). The empty phrase counts all words of a language.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.length("phrase") - F.length(F.replace("phrase", F.lit(" "))) + 1)

    def summed(counted: DataFrame, purpose: str, **observed):
        total = counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
        frequent = total.where((F.col("count") >= min_count) | (F.col("phrase") == ""))
        return materialize_counted(frequent.select("lang", "phrase", words.cast("int").alias("words"), "count"), purpose, **observed)

    short, seen = summed(docs.mapInArrow(_count_words_and_pairs, _COUNTS), "phrases", pairs=F.count_if(F.col("words") == 2))
    bits = min(MOST_BITS, 1 << max(6, int(BITS_PER_PAIR * (seen["pairs"] or 0)).bit_length()))
    frequent = docs.sparkSession.sparkContext.broadcast(_filter_of(short.where("words = 2"), bits))
    longer, _ = summed(docs.mapInArrow(_count_longer(frequent, bits), _COUNTS), "long-phrases")
    return short.unionByName(longer)


def mine_phrases(docs: DataFrame, min_count: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """Each language's ``top`` phrases of two to four words by how seldom their parts occur apart.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends. A phrase cut in two scores
    2,000,000 * count / (left count + right count), rounded down; its weakest cut decides. A
    phrase is left out if a longer frequent phrase holds it in ``covered_percent`` of its places.
    Returns ``lang``, ``rank``, ``phrase``, ``count``, ``left_count``, ``right_count``, ``lang_words``
    and ``score``; ties go to the more frequent phrase, then in byte order. NULL and empty texts
    hold no words, a NULL ``lang`` is ``und``, repeated documents count as often as they occur, and
    no documents give no phrases. Other columns of ``docs`` are ignored.
    """
    counts, seen = materialize_counted(count_phrases(docs, min_count), "frequent-phrases")
    fits = seen["rows"] <= BROADCAST_PHRASES
    phrase = F.col("phrase")
    # One more word is enough to look at: what lies between a phrase and a longer one is at least as frequent.
    parts = counts.where("words > 2").select("lang", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"),
        F.col("count").alias("longer"))
    candidates = (counts.where("words > 1").select("lang", "phrase", "words", "count", F.lit(None).cast("long").alias("longer"))
                  .unionByName(parts, allowMissingColumns=True)
                  .groupBy("lang", "phrase").agg(F.max("words").alias("words"), F.max("count").alias("count"), F.max("longer").alias("longer"))
                  .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("count"), F.lit(True))))
    cuts = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - words)")}))
    for side in ("left", "right"):
        known = SmallSide(counts.select("lang", phrase.alias(side), F.col("count").alias(f"{side}_count")), fits)
        cuts = join_small(cuts, known, ["lang", side])
    score = F.expr("(cast(count as decimal(20, 0)) * 2000000) div (cast(left_count as decimal(20, 0)) + right_count)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "left_count", "right_count"))
    scored = cuts.groupBy("lang", "phrase", "count").agg(weakest.alias("w")).select("lang", "phrase", "count", "w.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("count"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("count").alias("lang_words"))
    return join_small(ranked, SmallSide(totals, fits), "lang").select(
        "lang", "rank", "phrase", "count", "left_count", "right_count", "lang_words", "score")
