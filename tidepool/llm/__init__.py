"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames, with the job that applies
it to a folder of landed tables. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of these modules run on executors; ship them with the job, so that workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
