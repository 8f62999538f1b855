"""Operators for preparing text corpora that language models learn from."""
