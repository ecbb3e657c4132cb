"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
