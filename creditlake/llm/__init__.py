"""Operators that prepare text corpora for language-model training.

Functions that run inside Python tasks are shipped with their tasks, so executors need numpy,
pandas and the tokenizer libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
