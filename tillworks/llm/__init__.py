"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library imports this package. See the README in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
