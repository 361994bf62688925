"""Text corpus preparation for language-model training: filtering, deduplication, scrubbing and packing.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text``. Other columns are never read
unless an argument names them, so they cannot cause name collisions. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
