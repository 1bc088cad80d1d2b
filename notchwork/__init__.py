"""Company credit analytics on Spark: from filings, reviews and news to calibrated ratings."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
