"""Text corpus preparation for language model training: fingerprinting, filtering, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
