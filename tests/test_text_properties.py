"""Property tests: the text rules agree with a plain-Python statement of them on generated text."""

import datetime as dt
import hashlib
import re
from decimal import Decimal, ROUND_HALF_UP

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from shoplake.functions.keys import surrogate_key
from shoplake.functions.text import parse_bigint_text, parse_money_text, parse_timestamp_text

# Made-up export values: number-like text with signs, points, commas, spaces and junk.
number_text = st.one_of(
    st.from_regex(r"\A ?[+-]?[0-9]{1,22}(\.[0-9]{0,4})? ?\Z"),
    st.text(alphabet=" 0123456789.,+-$eNA/", max_size=12),
    st.none(),
)
time_text = st.one_of(
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z"),
    st.text(alphabet="0123456789-: /T", max_size=20),
    st.none(),
)


def py_bigint(v):
    if v is None:
        return None, True
    t = v.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None, False
    n = int(re.match(r"[+-]?[0-9]+", t).group(0))
    if not -(2 ** 63) <= n < 2 ** 63:
        return None, False
    return n, True


def py_money(v):
    if v is None:
        return None, True
    t = v.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", t):
        return None, False
    d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(d) >= Decimal("100000000"):
        return None, False
    return d, True


def py_time(v):
    if v is None:
        return None, True
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
        return None, False
    try:
        t = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None, False
    return t, True


def _spark_values(spark, values, parser):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    value, ok = parser("v")
    return [(r.x, r.ok) for r in df.select(value.alias("x"), ok.alias("ok")).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=60))
def test_whole_number_rule(spark, values):
    assert _spark_values(spark, values, parse_bigint_text) == [py_bigint(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=60))
def test_money_rule(spark, values):
    assert _spark_values(spark, values, parse_money_text) == [py_money(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(time_text, min_size=1, max_size=60))
def test_time_rule(spark, values):
    got = _spark_values(spark, values, parse_timestamp_text)
    want = [py_time(v) for v in values]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-(2 ** 63), 2 ** 63 - 1)),
                          st.one_of(st.none(), st.integers(-(2 ** 63), 2 ** 63 - 1))), min_size=1, max_size=40))
def test_surrogate_key(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r.k for r in df.select(surrogate_key("a", "b").alias("k")).collect()]
    text = lambda v: "_dbt_utils_surrogate_key_null_" if v is None else str(v)
    assert got == [hashlib.md5(f"{text(a)}-{text(b)}".encode()).hexdigest() for a, b in pairs]


def test_a_final_line_break_is_invalid(spark):
    row = spark.range(1).select(
        *[parse(F.lit(text))[1].alias(name) for name, parse, text in (
            ("whole", parse_bigint_text, "12\n"), ("money", parse_money_text, "1.50\n"),
            ("time", parse_timestamp_text, "2026-01-01 00:00:00\n"))]).first()
    assert not any(row)
