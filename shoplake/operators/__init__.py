"""Reusable DataFrame operators: checked joins, top-1 deduplication,
distributed ordinals, type-2 history, data tests and metric slicing."""
