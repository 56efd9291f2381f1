"""Operators that prepare text corpora for training language models.

Inputs are DataFrames with ``doc_id`` and ``text`` (or ``page_id``, ``url`` and ``html`` for pages). They may contain
nulls, duplicate rows and extra columns with any name. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
