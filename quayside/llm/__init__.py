"""Operators that prepare text for training language models.

Spark handles partitioning, shuffles and joins; within a task, NumPy and Arrow process one
bounded-size chunk at a time. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
