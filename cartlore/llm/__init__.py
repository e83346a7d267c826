"""Operators that turn raw text into training data for language models.

They filter, deduplicate, score, search, tokenize and pack a corpus. Each takes DataFrames and returns
a DataFrame, and the rest of the library does not depend on any of them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
