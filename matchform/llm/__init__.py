"""Operators that prepare a text corpus for language-model training: filters, deduplication, scoring and packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
