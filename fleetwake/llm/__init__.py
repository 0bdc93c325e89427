"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. Its executor-side code is pickled by value and
shipped with each task, so executors need its dependencies but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
