"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to the standard tables.  Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their tasks, so executors
# need no installed copy of this subpackage.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
