"""Clean, validate, model and price catalogs of graded gemstones with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few executor-side functions are serialized with each task.
# Executors then need numpy and pyarrow, but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
