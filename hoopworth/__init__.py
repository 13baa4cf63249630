"""Basketball contract value analysis on Apache Spark, from scraped pages to player rankings."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the few functions that run in Python workers are serialized
# with their tasks and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
