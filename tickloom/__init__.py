"""Market bars and technical indicators on Spark, for batch and streaming workloads."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few functions that run in Python workers are pickled by value with their tasks, so executors
# need numpy, pandas and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
