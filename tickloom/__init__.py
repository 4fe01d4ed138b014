"""Stock and currency feeds on PySpark: publishing, streaming tables, an archive and market analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the Arrow UDFs by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
