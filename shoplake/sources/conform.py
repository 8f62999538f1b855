"""Conform landed rows to a typed target schema by column name.

Columns are matched ignoring case; extra columns are dropped and target
columns a file lacks are NULL (or a fill value such as the load time). Each
value is converted with the rule for its source and target type, and a
per-value validity flag records whether a non-NULL value failed that rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from shoplake.functions.money import to_money
from shoplake.functions.text import parse_bigint_text, parse_money_text, parse_timestamp_text
from shoplake.sources.tables import find_column


@dataclass(frozen=True)
class ConformedColumn:
    name: str
    value: Column
    valid: Column


def _convert(src: Column, src_type: T.DataType, target: T.DataType) -> tuple[Column, Column]:
    if src_type == target:
        return src, F.lit(True)
    if isinstance(src_type, T.StringType):
        if isinstance(target, T.LongType):
            return parse_bigint_text(src)
        if isinstance(target, T.DecimalType):
            value, valid = parse_money_text(src)
            return value.cast(target), valid
        if isinstance(target, T.TimestampNTZType):
            return parse_timestamp_text(src)
    if isinstance(target, T.DecimalType) and isinstance(src_type, (T.DoubleType, T.FloatType)):
        value = to_money(src).cast(target)
        return value, src.isNull() | value.isNotNull()
    value = src.try_cast(target)
    return value, src.isNull() | value.isNotNull()


def conform_columns(df: DataFrame, target: T.StructType, fill: dict[str, Column] | None = None) -> list[ConformedColumn]:
    """Typed value and validity flag for every target column, matched by name ignoring case."""
    fill = fill or {}
    out = []
    for field in target.fields:
        if field.name in fill:
            out.append(ConformedColumn(field.name, fill[field.name].cast(field.dataType), F.lit(True)))
            continue
        src_name = find_column(df, field.name)
        if src_name is None:
            out.append(ConformedColumn(field.name, F.lit(None).cast(field.dataType), F.lit(True)))
            continue
        value, valid = _convert(F.col(src_name), df.schema[src_name].dataType, field.dataType)
        out.append(ConformedColumn(field.name, value, valid))
    return out


def bad_value_count(columns: list[ConformedColumn]) -> Column:
    """Number of non-NULL values in the row that fail their target type."""
    return sum((F.when(~c.valid, 1).otherwise(0) for c in columns), F.lit(0))


def conform_by_name(df: DataFrame, target: T.StructType, fill: dict[str, Column] | None = None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``df`` in the target layout; invalid values become NULL. ``keep`` columns ride along."""
    cols = conform_columns(df, target, fill)
    kept = [F.col(find_column(df, k)).alias(k) for k in keep if find_column(df, k)]
    return df.select(*[c.value.alias(c.name) for c in cols], *kept)
