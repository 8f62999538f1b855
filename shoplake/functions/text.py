"""Parsing of text-typed exports into typed values.

Each parser returns ``(value, valid)``: ``value`` is the typed value or NULL,
``valid`` is false only for a non-NULL input that breaks the rule, so NULL
input is never a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from shoplake.schemas import MONEY

# Whole number text: optional sign, digits, optionally a point and digits
# (the fraction is dropped). \z, unlike $, does not accept a final line break.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Money text: the same shape with at most two decimals.
MONEY_NUMBER = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
# Date-time text written yyyy-MM-dd HH:mm:ss.
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bigint_text(c: Column | str) -> tuple[Column, Column]:
    """Trimmed whole-number text to bigint; out-of-range numbers are invalid."""
    s = F.trim(_c(c))
    integral = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    value = F.when(s.rlike(WHOLE_NUMBER), integral.try_cast("bigint"))
    return value, _c(c).isNull() | value.isNotNull()


def parse_money_text(c: Column | str) -> tuple[Column, Column]:
    """Trimmed decimal text with at most two decimals to decimal(10,2)."""
    s = F.trim(_c(c))
    value = F.when(s.rlike(MONEY_NUMBER), s.try_cast(MONEY))
    return value, _c(c).isNull() | value.isNotNull()


def parse_timestamp_text(c: Column | str) -> tuple[Column, Column]:
    """A real date-time written yyyy-MM-dd HH:mm:ss to timestamp_ntz."""
    s = _c(c)
    value = F.when(s.rlike(DATE_TIME), s.try_cast("timestamp_ntz"))
    return value, s.isNull() | value.isNotNull()
