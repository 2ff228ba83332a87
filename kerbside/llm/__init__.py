"""Prepare text corpora for language model training: filtering, deduplication, mixing, sharding.

The operators take DataFrames with a ``text`` column and, where document identity matters, an
integer ``doc_id``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
