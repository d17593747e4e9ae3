"""Operators that prepare text and vectors as training data for language models."""

import sys

from pyspark import cloudpickle

# The functions that run on executors travel with each job, so this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
