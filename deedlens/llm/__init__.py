"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its task code is pickled by value, so
executors need only NumPy, pandas, PyArrow and xxhash installed, not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
