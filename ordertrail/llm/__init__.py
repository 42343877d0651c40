"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task. Executors need only numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
