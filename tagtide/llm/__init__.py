"""Operators that turn a corpus of documents into training data for language models.

They take DataFrames with the columns ``doc_id`` and ``text``. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
