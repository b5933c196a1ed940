"""Operators that prepare a text corpus for training language models.

Functions that run inside tasks are pickled by value, so executors do not need this package
installed. They do need numpy, pyarrow and, for token files, the tokenizers library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
