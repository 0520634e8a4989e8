"""Spark jobs for movie ratings, tree inventories, plain text and clock strings."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy-based functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
