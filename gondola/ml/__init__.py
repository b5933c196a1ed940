"""Stock-out classifiers, demand forecasts and the reorder backtest, built on MLlib.

Functions that run inside tasks are pickled by value, so executors need numpy and pyarrow but do
not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
