"""Distributed-trace analytics on Spark: from uploaded span events to trees, summaries and service health."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
