"""Preparing text corpora for training language models, one operator per module.

Each operator takes a DataFrame and returns one. Work that Spark's expressions
cannot state runs in Arrow functions over blocks of rows; :mod:`.jobs` applies
the operators to a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them: executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
