"""Data mining jobs on PySpark: salary reports, rating prediction, frequent itemsets and text clustering."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers are serialized with their tasks and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
