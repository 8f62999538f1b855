"""shoplake: a Spark-native sales ELT and analytics library.

The library loads landed product and sale extracts into typed raw tables,
stages and deduplicates them, builds product and sales marts, keeps type-2
product history, checks data quality and freshness, and loads new files
incrementally with Structured Streaming. Every step is a function from
DataFrames to DataFrames, so Catalyst plans the whole chain at once.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers travel with the job, so executors need not have this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

from shoplake.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
