"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and search.

Each module implements one operator as DataFrame transformations. ``queries`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
