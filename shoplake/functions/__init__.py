"""Column-level building blocks: keys, money, text parsing, time and draws.

Each function takes and returns ``pyspark.sql.Column`` objects built from
Spark's own functions, so they stay inside whole-stage code generation.
"""

from shoplake.functions.keys import surrogate_key, NULL_KEY_TEXT
from shoplake.functions.money import (
    line_revenue,
    money_or_zero,
    price_level,
    to_money,
)
from shoplake.functions.text import parse_bigint_text, parse_money_text, parse_timestamp_text
from shoplake.functions.time import (
    epoch_rescale,
    format_ts,
    month_bucket,
    seconds_between,
    shift_timestamp,
    ts_literal,
)
from shoplake.functions.draws import uniform_int

__all__ = [
    "NULL_KEY_TEXT",
    "epoch_rescale",
    "format_ts",
    "line_revenue",
    "money_or_zero",
    "month_bucket",
    "parse_bigint_text",
    "parse_money_text",
    "parse_timestamp_text",
    "price_level",
    "seconds_between",
    "shift_timestamp",
    "surrogate_key",
    "to_money",
    "ts_literal",
    "uniform_int",
]
