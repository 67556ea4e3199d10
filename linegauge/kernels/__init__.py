"""Numerical kernels that run inside tasks, on data that Spark has already aggregated or partitioned.

They are pickled by value, so this package does not need to be installed on the executors. As a
result, they must import only NumPy and the standard library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
