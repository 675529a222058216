"""NumPy and Arrow kernels that run on bounded batches within Spark partitions.

The kernels are pickled by value with their tasks, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
