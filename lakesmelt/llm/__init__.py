"""Operators that prepare training data for language models. Nothing else in the library depends on them."""

from pyspark import cloudpickle

import lakesmelt

# Pickle library code by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(lakesmelt)
