"""Spark jobs for word counts, keyed stores, element streams and alert paging."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
