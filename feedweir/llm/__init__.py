"""Operators that turn raw documents and web pages into training data for language models."""

import sys

from pyspark import cloudpickle

# Serialize this package by value in task closures, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
