"""Operators for preparing language-model training data: cleaning, deduplication, mixing, tokens.

Functions that run in Python workers travel with the job, so executors need only the third-party
libraries and not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
