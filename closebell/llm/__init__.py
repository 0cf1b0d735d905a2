"""Operators that prepare a text corpus for training a language model.

A document table has a ``text`` column and usually an integer ``doc_id``. Operators that add columns
overwrite existing columns of the same name and preserve all others. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
