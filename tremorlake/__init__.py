"""Earthquake catalogue preparation and analysis on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few Python helpers that run inside tasks, so executors need
# numpy, pandas and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
