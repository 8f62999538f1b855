"""The corpus operators as jobs over a folder of tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.llm.benchmark_leaks import find_leaks
from shoplake.llm.bpe import decode, encode, read_vocabulary
from shoplake.llm.phrases import mine_phrases
from shoplake.llm.repeated_passages import remove_repeats
from shoplake.llm.secrets import scan_secrets
from shoplake.llm.sharding import assign_shards
from shoplake.llm.similarity_join import group_similar
from shoplake.llm.toxicity import fit_toxicity, score_toxicity
from shoplake.llm.url_rules import PathRule, judge_urls
from shoplake.llm.vector_search import top_inner_products
from shoplake.llm.warc import read_archive, write_archive
from shoplake.llm.whitening import fit_whitening, whiten, whitening_error
from shoplake.session import scratch_dir
from shoplake.sources.tables import read_table

PATH_RULES = [PathRule("allow", "org", "/"), PathRule("block", "example.org", "/es/"),
              PathRule("block", "example.org", "/en/1"), PathRule("allow", "com", "/fr/"),
              PathRule("block", "com", "/de/")]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url with its host, path, fitting rule and verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, PATH_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among 40, its slot there, and its shard once a 41st is added."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(docs, "doc_id", 40).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def _finite(vector: str) -> Column:
    """Whether a vector holds numbers only; NULL for a NULL vector."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hundredth vector, the ten others with the highest whole-number inner product."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = (read_table(spark, data_dir, "embeddings").where(_finite("embedding"))
               .select("vec_id", whole.alias("vector")))
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), 10)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with its place and similarity."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's token ids and the text decoded from them, as digests."""
    definition = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decode(encode(docs, definition, packed=True).drop("text"), definition).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out of the fit by document id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's count of secrets of known shape and the spans of all secrets."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    spans = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    shaped = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(spans(shaped), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, those removed as repeats, and a digest of the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of distinct three-word shingles and its group of near copies."""
    return group_similar(read_table(spark, data_dir, "documents"), words=3, percent=90)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases of two to four words that occur together far more often than apart."""
    return mine_phrases(read_table(spark, data_dir, "documents").select("text", "lang")).select(
        "lang", "rank", "phrase", F.col("count").alias("a"), F.col("left_count").alias("l"), F.col("right_count").alias("r"),
        F.col("lang_words").alias("n"), "score")


def whitened_vectors(spark: SparkSession, data_dir: str, components: int = 32) -> DataFrame:
    """Every vector's first whitened components, with the share of variance each explains."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    vectors = read_table(spark, data_dir, "embeddings").where(_finite("embedding")).select("vec_id", whole.alias("vector"))
    model = fit_whitening(vectors, components)
    explained = F.array(*[F.lit(share) for share in model.explained]).cast("array<double>")
    return (whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(whitening_error(vectors, model)).alias("identity_error")))


def archived_pages(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Every page written to a web archive and read back: payload length and digest, and the page it repeats."""
    path = archive or scratch_dir(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages").select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload")), path)
    return read_archive(spark, path, with_data=False).where("last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", F.col("payload_sha256").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))
