"""NumPy kernels that run inside Spark tasks on groups of bounded size.

The kernels import nothing else from this library and are pickled by value with each task, so
executors need NumPy and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
