"""Operators that prepare a text corpus for training a language model.

Each operator takes and returns DataFrames; ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
