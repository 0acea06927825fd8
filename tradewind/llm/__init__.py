"""Operators that prepare text for language-model training, each a DataFrame -> DataFrame function.

Functions that run in Python workers are shipped by value, so executors need
not have this package on their path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
