"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its operators select the columns they need and ignore
the rest, so extra input columns may have any names. Intermediate tables are written to ``spark.checkpoint.dir``.

Code that runs on the executors is pickled by value, so the package does not need to be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
