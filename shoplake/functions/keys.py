"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text that stands in for a NULL key part, so NULL and '' hash differently.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL written as NULL_KEY_TEXT."""
    texts = [
        F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(NULL_KEY_TEXT))
        for p in parts
    ]
    return F.md5(F.concat_ws("-", *texts))
