"""Forecast every series in parallel with a seasonal ARIMA and an additive model.

Spark builds the histories, tests and differences them, runs the ARIMA order search, and derives all
output tables from the fits. MLlib has neither model, so NumPy fits one specified model per row.
"""

import sys

from pyspark import cloudpickle

# Pickle the model code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
