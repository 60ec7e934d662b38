"""Find, explain and monitor the topics of large review collections with Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value in task closures so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
