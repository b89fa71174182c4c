"""Operators that prepare a text corpus for training language models.

Every operator is one module with its own documented input, output and handling of
odd rows; `queries` applies them to the tables of a data folder. The functions that run
on executors are pickled by value, so the cluster needs no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
