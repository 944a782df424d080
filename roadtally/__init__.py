"""Road-traffic counts from two sensor networks, integrated with PySpark.

``sources`` reads the feeds, ``operators`` and ``models`` transform DataFrames, ``sinks`` writes them, and
``plans`` and ``streaming`` compose these into batch and streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
