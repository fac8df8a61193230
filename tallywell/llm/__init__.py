"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Every operator treats null
text as empty, returns an empty result for empty input, and accepts extra columns regardless of
their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
