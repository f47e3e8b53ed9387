"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Operators that add columns
overwrite any of the same name and preserve the rest. Operators that return a new table ignore extra
columns. An empty corpus produces an empty result with the same output schema. Texts of any length
are processed without truncation.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
