"""Preparing a text corpus for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run on workers travel with their tasks, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
