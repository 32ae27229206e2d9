"""Operators that prepare training data for language models: filtering, deduplication, search, formatting and mixing.

Each operator takes and returns DataFrames. `jobs` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
