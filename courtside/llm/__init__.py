"""Operators that turn raw text collections into language-model training data."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel whole, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
