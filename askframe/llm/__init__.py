"""Operators that prepare a corpus for training language models. Nothing else in the library depends on them.

Each operator takes DataFrames, and ``queries`` applies the operators to the tables in a data directory. Documents have
an integer ``doc_id`` and a ``text`` column. Operators that add columns overwrite input columns of the same name; all
others ignore columns they do not reference.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
