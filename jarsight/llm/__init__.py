"""Operators that prepare text corpora for training language models.

Functions that run inside tasks are shipped with each task, so executors need
not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
