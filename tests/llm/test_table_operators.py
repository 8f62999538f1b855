"""Sharding, chat formatting, url rules and vector search on small rows made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from shoplake.llm import vector_search
from shoplake.llm.chat import format_conversations, learned_text, read_turns
from shoplake.llm.sharding import assign_shards
from shoplake.llm.url_rules import PathRule, judge_urls
from shoplake.llm.vector_search import top_inner_products


def test_a_new_shard_only_takes_rows(spark):
    rows = assign_shards(spark.range(20_000).withColumn("slot", F.lit("old")), "id", 7).collect()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) and 2500 < len(s) < 3200 for s in sizes)
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {7} and 2200 < len(moved) < 2800
    again = {r.id: r.shard for r in assign_shards(spark.range(20_000), "id", 8).collect()}
    assert all(again[r.id] == r.grown_shard for r in rows)


def test_sharding_odd_keys(spark):
    rows = assign_shards(spark.createDataFrame([(None,), (None,), (5,), (5,), (-3,)], "id long"), "id", 3).collect()
    assert len(rows) == 5 and len({r.shard for r in rows if r.id is None}) == 1
    assert assign_shards(spark.range(0), "id", 3).count() == 0
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), "id", 0)


def test_chat_texts_come_back_exactly(spark):
    # Turns made up to imitate the template's own marks.
    draw, pieces = random.Random(4), ["<|end|>", "<|", "<", "|", "\\", "\\<|says|>", "<|turn|>", "a", "\n", "é", "$1"]
    turns = [(c, t, "assistant" if t % 2 else "user", "".join(draw.choices(pieces, k=draw.randrange(9)))) for c in range(40) for t in range(4)]
    turns += [(50, 0, "assistant", "first"), (51, None, None, None), (52, 0, "system", "s"), (52, 1, "user", "u"), (53, 0, "user", "x"), (53, 1, "user", "y")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    done = format_conversations(frame).withColumns({"turns": read_turns(F.col("formatted")), "learned": learned_text(F.col("segments"))}).collect()
    for row in done:
        said = [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == said
        assert row.learned == "".join(t for r, t in said if r == "assistant")
        assert "".join(s.text for s in row.segments) == row.formatted
    valid = {r.conv_id: r.valid_order for r in done}
    assert valid[0] and valid[52] and not (valid[50] or valid[51] or valid[53])
    assert format_conversations(frame.limit(0)).count() == 0


def test_urls_are_judged_by_rules_then_by_mined_tokens(spark):
    rules = [PathRule("allow", "org", "/"), PathRule("block", "shop.org", "/ad/"), PathRule("block", "com", "/ad/")]
    urls = ["http://A.Shop.ORG/ad/1?x", "http://shop.org/news", "http://xshop.org/ad/", None, "no scheme", "x://y://z", "http://b.net/ad/7#f", "http://b.net/news/8", "ftp://h.net?q=/ad/"]
    urls += [f"http://s{i}.com/ad/{i}" for i in range(40)] + [f"http://s{i}.org/news/{i}" for i in range(40)]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("verdict", F.lit("old"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(frame, rules).collect()}
    assert len(got) == len(urls)
    assert [got[i] for i in range(9)] == [
        ("a.shop.org", "/ad/1", "shop.org/ad/", "block"), ("shop.org", "/news", "org/", "allow"), ("xshop.org", "/ad/", "org/", "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("y:", "//z", None, "allow"), ("b.net", "/ad/7", None, "block"),
        ("b.net", "/news/8", None, "allow"), ("h.net", "", None, "allow")]


def test_inner_products_match_brute_force(spark):
    draw = random.Random(6)
    vectors = [(i, [draw.randrange(-50, 50) for _ in range(6)]) for i in range(900)] + [(1000 + i, [7] * 6) for i in range(50)]
    vectors += [(2000, [1, 2]), (2001, [3, 4]), (2002, None), (2003, []), (None, [1] * 6), (2004, [2**40] * 6)]
    frame = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    queries = frame.where("vec_id % 100 = 0")
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in top_inner_products(frame, queries, 5, shard_rows=200).collect())
    usable = [(i, v) for i, v in vectors if i is not None and v]
    wanted = []
    for q, x in usable:
        if q % 100 == 0:
            best = sorted((-sum(a * b for a, b in zip(x, v)), i) for i, v in usable if i != q and len(v) == len(x))[:5]
            wanted += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert got == sorted(wanted)
    assert top_inner_products(frame.limit(0), queries, 5).count() == 0


def test_a_task_holds_one_block_of_queries(spark, monkeypatch):
    search_shard = vector_search._search_shard

    def bounded(k):
        search = search_shard(k)

        def run(key, shard, asked):
            assert len(asked) <= 200
            return search(key, shard, asked)
        return run
    draw = random.Random(7)
    frame = spark.createDataFrame([(i, [draw.randrange(-50, 50) for _ in range(6)]) for i in range(900)], "vec_id long, vector array<long>")
    whole = sorted(top_inner_products(frame, frame, 3, shard_rows=1000).collect())
    monkeypatch.setattr(vector_search, "_search_shard", bounded)
    assert sorted(top_inner_products(frame, frame, 3, shard_rows=200, block_rows=100).collect()) == whole


def test_a_change_of_parallelism_between_searches_loses_nothing(spark, monkeypatch):
    draw = random.Random(8)
    rows = [(i, [draw.randrange(-50, 50) for _ in range(4)]) for i in range(3000)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(6)
    queries = frame.where("vec_id % 300 = 0")
    write = vector_search.materialize_counted

    def resized(*args, **kwargs):
        # As if executors came or went: stored rows are split otherwise from now on.
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(draw.choice([300, 3000, 30_000_000])))
        return write(*args, **kwargs)
    monkeypatch.setattr(vector_search, "materialize_counted", resized)
    try:
        got = top_inner_products(frame, queries, 4, shard_rows=400).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    wanted = []
    for q, x in rows[::300]:
        best = sorted((-sum(a * b for a, b in zip(x, v)), i) for i, v in rows if i != q)[:4]
        wanted += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(wanted)


def test_long_urls_are_judged_soon(spark):
    # 2^40 combinations of path segments, alone and in nested prefixes.
    parts = [f"s{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40)]
    urls = ["http://a.org/" + "/".join(parts[:n]) for n in range(1, 41) for _ in range(3)] + ["http://b.net/" + "/".join(parts), "http://c.net/"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumns({"_fit": F.lit("mine"), "HOST": F.lit("old")})
    got = judge_urls(frame, [PathRule("allow", "org", "/"), PathRule("block", "a.org", "/sa")])
    rows = got.collect()
    assert got.columns == ["page_id", "url", "_fit", "host", "path", "rule", "verdict"] and {r["_fit"] for r in rows} == {"mine"}
    assert len(rows) == len(urls) and next(r for r in rows if r.host == "b.net").verdict == "block"
    assert judge_urls(frame.limit(0), []).count() == 0
