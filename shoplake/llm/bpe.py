"""Encode whole texts with a word-level BPE vocabulary, and decode them again.

White space never takes part in a token of such a vocabulary, so a text's ids are the
ids of its words, end to end. Spark counts the distinct words of all texts; the most
frequent ones are encoded once into a table of bounded size that every task joins back
by position. The long tail of rare words is encoded where it occurs, each word once per
slice of texts and remembered. Decoding looks ids up in the vocabulary's id-to-piece table.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from shoplake.llm.batches import slices, texts_of, with_results
from shoplake.operators.joins import materialize

# A word enters the shared table if it makes up one in so many words of all texts, so the
# table can never hold more words than this; it usually holds far fewer.
COMMON_WORDS = 2_000_000
# Rare words that a task remembers before it forgets them. Few of them come again in the
# same task, so remembering more takes memory and saves hardly any work.
RARE_WORDS = 50_000
# Words encoded in one call, as the library's results are far larger than the ids.
WORDS_AT_ONCE = 4096


def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def read_vocabulary(path: str) -> str:
    """A tokenizer definition whose tokens never hold white space and that has no decoder of its own."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    definition = json.loads(text)
    if definition["model"].get("end_of_word_suffix") is None or definition.get("decoder") is not None:
        raise ValueError("a word-level vocabulary without a decoder is needed")
    return text


def _encode_words(tokenizer, words: list[bytes]) -> list[bytes]:
    """The ids of each word as little-endian unsigned 32-bit integers."""
    coded = []
    for i in range(0, len(words), WORDS_AT_ONCE):
        some = tokenizer.encode_batch_fast([w.decode() for w in words[i:i + WORDS_AT_ONCE]], add_special_tokens=False)
        coded += [np.array(e.ids, "<u4").tobytes() for e in some]
    return coded


def distinct_words(docs: DataFrame, column: str = "text") -> DataFrame:
    """Each distinct word of all texts (``word``, as bytes) with its number of uses (``uses``)."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, column):
                counts = Counter(chain.from_iterable(map(bytes.split, texts_of(part, column))))
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                                 names=["word", "uses"])
    schema = StructType([StructField("word", BinaryType()), StructField("uses", LongType())])
    return docs.select(column).mapInArrow(run, schema).groupBy("word").agg(F.sum("uses").alias("uses"))


def word_table(docs: DataFrame, definition: str, column: str = "text", words: int = COMMON_WORDS) -> dict[bytes, bytes]:
    """Ids of each distinct word that makes up one in ``words`` of all words or more, each encoded once."""
    def run(batches):
        tokenizer = _tokenizer(definition)
        for batch in batches:
            found = batch.column("word").to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(_encode_words(tokenizer, found), pa.binary())],
                                             names=["word", "ids"])
    counted = materialize(distinct_words(docs, column), "words")
    least = -(-(counted.agg(F.sum("uses")).first()[0] or 0) // words)
    common = counted.where(F.col("uses") >= least).select("word")
    table = common.mapInArrow(run, StructType([StructField("word", BinaryType()), StructField("ids", BinaryType())])).toArrow()
    return dict(zip(table.column("word").to_pylist(), table.column("ids").to_pylist()))


def encode(docs: DataFrame, definition: str, column: str = "text", packed: bool = False,
           words: int = COMMON_WORDS) -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens`` of the whole text.

    ``token_ids`` is an array of integers or, if ``packed``, their bytes as little-endian
    unsigned 32-bit integers. NULL and empty texts have no tokens. Columns of these names
    are replaced; no special tokens are added.
    """
    common = docs.sparkSession.sparkContext.broadcast(word_table(docs, definition, column, words))

    def make():
        tokenizer, codes = _tokenizer(definition), dict(common.value)

        def work(texts: list[bytes]) -> list[pa.Array]:
            if len(codes) > len(common.value) + RARE_WORDS:
                codes.clear()
                codes.update(common.value)
            split = [t.split() for t in texts]
            new = list(set(chain.from_iterable(split)) - codes.keys())
            codes.update(zip(new, _encode_words(tokenizer, new)))
            ids = [b"".join(map(codes.__getitem__, words)) for words in split]
            counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            if packed:
                shown = pa.array(ids, pa.binary())
            else:
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                shown = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            return [shown, pa.array(counts)]
        return work

    kind = BinaryType() if packed else ArrayType(IntegerType())
    return with_results(docs, column, [StructField("token_ids", kind), StructField("n_tokens", LongType())], make)


def decode(coded: DataFrame, definition: str, column: str = "token_ids") -> DataFrame:
    """``coded`` with ``decoded``: the pieces of the packed ids in ``column``, joined by spaces."""
    tokenizer = _tokenizer(definition)
    # Only the pieces travel to the tasks: as many as the vocabulary has, whatever the input.
    table = coded.sparkSession.sparkContext.broadcast([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())])

    def make():
        piece = table.value.__getitem__
        return lambda packed: [pa.array([" ".join(map(piece, np.frombuffer(ids, "<u4").tolist())) for ids in packed], pa.string())]
    return with_results(coded, column, [StructField("decoded", StringType())], make)
