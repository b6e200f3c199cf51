"""Prepare text corpora for language model training: filtering, deduplication, tokenization, packing and sharding.

Operators take a DataFrame with a bigint `doc_id` column and a `text` column. Unless documented otherwise, null text
is treated as empty, text is never truncated, empty input produces empty output, and extra columns are ignored
regardless of their names. A *word* is a run of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

from citescope import errors

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
