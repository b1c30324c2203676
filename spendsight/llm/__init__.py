"""Operators that turn a raw text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers with the task that uses
# them, so executors need no installation of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
