"""Operations that turn a text corpus into training data for language models.

Each module holds one operator with an interface of its own and a
``run_<name>(spark, tables_dir)`` function that applies it to a whole table.
Functions that run in Python on the executors travel with the tasks, so
executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
