"""Operators that prepare text collections for training language models."""

from pyspark import cloudpickle

import rentlens

# Functions of this package travel inside the tasks that use them, so executors
# need no installation of their own.
cloudpickle.register_pickle_by_value(rentlens)
