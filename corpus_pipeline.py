"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mask, tokenize.

Each stage takes (spark, docs, sf_dir) and works on all documents that the one before it
kept. ``run`` applies them to ``documents``, writing every stage's result as Parquet.

No stage drops a document for a NULL or empty text or a missing id, and rows that repeat an
id are judged alike and stay together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm.benchmark_leaks import find_leaks
from shoplake.llm.bpe import decode, encode, read_vocabulary
from shoplake.llm.secrets import mask_secrets
from shoplake.llm.similarity_join import group_similar
from shoplake.llm.toxicity import fit_toxicity, score_toxicity
from shoplake.operators.joins import join_small, materialize
from shoplake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a classifier fitted on the labelled ones does not find toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (five-word shingles, 0.8)."""
    copies = group_similar(docs, words=5, percent=80).where("doc_id != component_id").select("doc_id")
    return join_small(docs, copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark item."""
    return find_leaks(docs, read_table(spark, sf_dir, "benchmark")).where(F.size("leaks") == 0).select(*docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with a mark in place of each secret and ``n_chars`` to match."""
    masked = mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids (packed little-endian unsigned 32-bit integers) and the text they decode to."""
    definition = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Written in between, so that no task needs an encoding and a decoding worker at once.
    coded = materialize(encode(docs.select("doc_id", "text"), definition, packed=True).drop("text"), "token-ids")
    return decode(coded, definition)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_credentials),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
