"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column; null text is always treated as an
empty string. Operators that add columns overwrite those of the same name and preserve all others.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with tasks, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
