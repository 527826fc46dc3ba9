"""Text corpus preparation for language-model training: extraction, filtering, deduplication and mixing."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
