"""Validate, load and profile retail order files on Spark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
