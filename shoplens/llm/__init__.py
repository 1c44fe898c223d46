"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to the tables of a data
folder. Functions that run in Python workers are shipped by value, so a cluster needs no copy
of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
