"""NumPy kernels that run inside tasks, on one Arrow batch or one bounded block at a time.

These modules are pickled by value with each task, so executors need NumPy and PyArrow but not this
package. They must not import from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
