"""Small NumPy routines that run on executors, over rows that Spark has already partitioned.

They are pickled by value and shipped with each task, so executors need NumPy but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
