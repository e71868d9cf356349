"""Daily market data on Spark: loading, quality checks, indicators, watchlists and request analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
