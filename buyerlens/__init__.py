"""Customer segmentation on Spark, from raw invoice lines to named and monitored segments."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few NumPy routines used inside tasks are serialised with the task,
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
