"""Operators that prepare text, vectors and conversations for language-model training.

Functions of this package travel to the executors with the tasks that use
them, so it has to be installed only where the Spark driver runs.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
