"""Preparing text corpora and conversations for training language models.

Each module holds one operator of DataFrame to DataFrame with its own options,
and the job that runs it over the tables of a folder. Functions that run inside
Spark's Python workers travel with the job, so the workers need no installed
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
