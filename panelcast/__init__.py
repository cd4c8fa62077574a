"""Weekly demand forecasting for many markets and products, on Apache Spark."""

import sys

from pyspark import cloudpickle

from panelcast.settings import Boosting, Settings

__all__ = ["Boosting", "Settings"]

# Pickle the few executor-side functions by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
