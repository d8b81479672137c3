"""Loan portfolio reporting, principal component analysis, decision analytics and corpus preparation on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers are serialized with the tasks that use them. Executors need
# NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
