"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to a DataFrame;
``jobs`` applies them to the tables of a data folder.  Nothing else in the
library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
