"""Tabular analytics on Spark: clean, profile, encode, split, model, cluster, evaluate and audit."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
