"""Flight operations analytics on Spark: a medallion lake, reports, delay models and forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
