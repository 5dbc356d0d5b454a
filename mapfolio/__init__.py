"""Fixed-scale map books on Spark: split areas into sheets, index the pages and build PDF bundles."""

import sys

from pyspark import cloudpickle

from mapfolio.layout import A4_LANDSCAPE, Layout

__all__ = ["A4_LANDSCAPE", "Layout"]

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
