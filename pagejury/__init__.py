"""Rank wiki pages, judge their subjects with a language model and store the verdicts."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run on executors by value, so the package does not need to be
# installed on the cluster.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
