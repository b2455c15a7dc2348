"""Sensor fleet monitoring on Spark: ingestion, uptime, environment and spectra."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
