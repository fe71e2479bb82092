"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Those that add columns overwrite existing columns with the
same name and leave all other columns unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so users don't have to install this package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
