"""In-context prediction on tables and streams with PySpark.

A model is a small set of labelled example rows, called its *context*. There is no training step: each
input row is scored by comparing it with those examples, and a new context creates a new model version.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
