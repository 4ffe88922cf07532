"""Text corpus preprocessing for language model training. The rest of the library does not depend on this package."""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the little code each task needs, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
