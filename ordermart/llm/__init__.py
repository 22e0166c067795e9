"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Most accept ``carry``, the names of the input columns to pass through to the output. Other unused columns are ignored.
If a passthrough column has the same name as a result column, the result column takes precedence.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
