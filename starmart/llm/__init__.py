"""Operators that turn a raw text corpus into training data for language models.

Operators take DataFrames with `doc_id` and `text` columns and process each text without truncation. Unless
documented otherwise, they return every input row, including duplicates, with result columns added. Result columns
overwrite input columns of the same name. All other columns pass through unchanged, including nulls.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
