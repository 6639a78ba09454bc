"""Prepare a text corpus for language model training: scoring, deduplication and encoding.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Each row is a separate document,
even if its id is null or duplicated, and null text is treated as empty. Other columns are ignored
regardless of their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
