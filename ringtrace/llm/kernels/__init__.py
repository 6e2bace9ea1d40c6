"""NumPy and Arrow kernels that run inside tasks, on bounded batches of texts.

These modules are pickled by value with each task, so they must not import anything from
``ringtrace`` outside this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
