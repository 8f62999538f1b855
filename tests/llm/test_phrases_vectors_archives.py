"""Phrase mining, whitening and web archives on small rows made up for the test."""

import gzip
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplake.llm import phrases, warc, whitening
from tests.llm import brute_force


@pytest.mark.parametrize("shard_words, bits", [(2_000_000, 1 << 30), (300, 64)])
def test_phrases_match_brute_force(spark, monkeypatch, shard_words, bits):
    # Few words, so that phrases repeat, overlap and tie.
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(phrases, "MOST_BITS", bits)
    draw = random.Random(3)
    words = ["a", "b", "C", "é", "dd", "e.", "f,g", "a", "a", "\t", "\n", "  ", "x-y", " "]
    docs = [(draw.choice(["en", "de", None]), " ".join(draw.choices(words, k=draw.randrange(60)))) for _ in range(300)]
    docs += [("en", None), ("en", ""), ("fr", "once"), ("en", "new york city hall " * 40), ("en", "." * 500), *docs[:5]]
    frame = spark.createDataFrame(docs, "lang string, text string").withColumns({"LANG_WORDS": F.lit(1), "rank": F.lit(2)}).repartition(3)
    for top, covered in ((2000, 80), (7, 40)):
        got = phrases.mine_phrases(frame.drop("rank"), 10, top, covered).collect()
        assert sorted(map(tuple, got)) == sorted(brute_force.phrases(docs, 10, top, covered))
    assert phrases.mine_phrases(frame.limit(0)).count() == 0


def test_each_language_numbers_its_own_words():
    rows = pa.RecordBatch.from_pydict({"lang": ["en", "de", "en", "fr", "fr"], "text": ["a B. a", "b", "C b", None, ""]})
    found = {lang: (ids.tolist(), words.to_pylist()) for lang, ids, words in phrases._shards([rows])}
    assert found == {"en": ([1, 2, 0, 1, 0, 3, 2, 0], [b"", b"a", b"b", b"c"]), "de": ([1, 0], [b"", b"b"]), "fr": ([0, 0], [b""])}


def test_languages_without_words_have_no_phrases(spark):
    rows = [("fr", None), ("fr", ""), ("de", "..."), (None, "one two " * 3)]
    got = phrases.mine_phrases(spark.createDataFrame(rows, "lang string, text string"), 2).collect()
    assert {r.lang for r in got} == {"und"} and sorted(map(tuple, got)) == sorted(brute_force.phrases(rows, 2, 2000, 80))


def test_whitening_matches_eigenvectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "SLICE_NUMBERS", 300)
    draw = np.random.default_rng(5)
    x = np.floor(draw.normal(size=(700, 6)) @ draw.normal(size=(6, 6)) * [900, 80, 9, 50, 3, 70]).astype(int) + 1_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, []), (902, [1, 2]), (None, x[0].tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("Whitened", F.lit("old")).repartition(5)
    model = whitening.fit_whitening(frame, 4)
    got = whitening.whiten(frame, model).collect()
    fitted = np.vstack([x, x[:1]])
    centred = fitted - fitted.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fitted))
    assert len(got) == 701 == model.rows and "Whitened" not in got[0].asDict()
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-9)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    by_id = {r.vec_id: r for r in got if r.vec_id is not None}
    wanted = centred[:700] @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([by_id[i].whitened for i in range(700)]), np.abs(wanted), atol=1e-6)
    sums = [sum(int(v) for v in column) for column in fitted.T]
    assert all(by_id[i].deviation == sum((701 * int(v) - s) ** 2 for v, s in zip(x[i], sums)) for i in range(700))
    assert whitening.whitening_error(frame, model) < 1e-9


@pytest.mark.parametrize("vectors, components", [([], 0), ([[5, 5]] * 4, 0), ([[1, 2, 7], [2, 4, 7], [4, 8, 7], [9, 18, 7]], 1), ([[3]], 0)])
def test_dimensions_without_variance_have_no_component(spark, vectors, components):
    frame = spark.createDataFrame([(v,) for v in vectors], "vector array<long>")
    model = whitening.fit_whitening(frame)
    got = whitening.whiten(frame, model).collect()
    assert len(got) == len(vectors) and all(len(r.whitened) == components for r in got)
    assert whitening.whitening_error(frame, model) < 1e-6


def test_archives_come_back_exactly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BATCH_BYTES", 2000)
    # Payloads that look like records of an archive, and characters that segments cut in two.
    payloads = ["", None, "short", "short", "é€𝄞" * 40, "é€𝄞" * 40, "é€𝄞" * 40, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9, "x" * 100, "x" * 100, "y" * 99, "y" * 99, "z" * 5000]
    rows = [(i * 7 % 13, f"http://a.b/{i}\r\nWARC-Type: x" if i % 2 else None, p) for i, p in enumerate(payloads)]
    rows += [(None, "u", "w" * 200), (50, "u", "w" * 200), (60, "u", "v" * 200), (60, "u", "v" * 200)]
    frame = spark.createDataFrame(rows, "record_id long, url string, payload string").withColumn("Refers_To", F.lit("old"))
    warc.write_archive(frame.repartition(2), f"{tmp_path}/archive", segment_bytes=64)
    chunks = warc.read_archive(spark, f"{tmp_path}/archive").collect()
    first = {}
    for key, _, payload in rows:
        if key is not None and len((payload or "").encode()) >= 100:
            first[payload] = min(key, first.get(payload, key))
    last = [r for r in chunks if r["last"]]
    wanted = []
    for key, _, payload in rows:
        held, original = (payload or "").encode(), first.get(payload, key)
        wanted.append((str(key), "response" if original == key else "revisit", None if original == key else str(original), len(held), hashlib.sha256(held).hexdigest()))
    assert sorted((str(r.record_id), r.record_type, r.refers_to, r.payload_bytes, r.payload_sha256) for r in last) == sorted(wanted, key=lambda w: w[:2])
    assert all(r.intact for r in last if r.record_type == "response") and max(len(r.data) for r in chunks) <= 64
    for key, url, payload in rows[:13]:
        mine = sorted((r for r in chunks if r.record_id == str(key)), key=lambda r: r.chunk)
        if mine[0].record_type == "response":
            assert b"".join(r.data for r in mine) == (payload or "").encode()
        assert mine[0].target_uri == (url and url.replace("\r", "%0D").replace("\n", "%0A"))
    assert all(r.data is None for r in warc.read_archive(spark, f"{tmp_path}/archive", with_data=False).collect())
    warc.write_archive(frame.limit(0), f"{tmp_path}/empty")
    assert warc.read_archive(spark, f"{tmp_path}/empty").count() == 0


def test_reads_archives_of_other_writers(spark, tmp_path):
    # Made up in the form that crawlers write: one gzip member per record, records without payload digest.
    records = [b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n",
               b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\nContent-Type: application/http; msgtype=response\r\n"
               b"Content-Length: 24\r\n\r\nHTTP/1.1 404 No\r\n\r\nhello\r\n\r\n"]
    Path(tmp_path, "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    got = warc.read_archive(spark, str(tmp_path)).collect()
    assert [(r.record_id, r.record_type, bytes(r.data), r.intact) for r in got] == [
        ("<urn:uuid:1>", "warcinfo", b"a: b", None), ("<urn:uuid:2>", "response", b"hello", None)]
