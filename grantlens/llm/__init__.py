"""Preparation of text and embedding corpora for training language models.

Each module holds one operator as functions of DataFrames; ``jobs`` applies them to the tables of a
folder. Numeric work runs in numpy inside Spark tasks, on Arrow batches; Spark partitions, joins
and aggregates. Nothing else in the package imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this subpackage's functions with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
