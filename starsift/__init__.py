"""Product-review and photo-tag analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the few numpy helpers used inside tasks are serialized with
# them and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
