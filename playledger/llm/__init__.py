"""Operators that prepare a text corpus for training language models.

Unlike the warehouse jobs, most of them run NumPy on the executors. That code is pickled by value,
so executors need the third-party dependencies but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
