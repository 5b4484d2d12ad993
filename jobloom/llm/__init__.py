"""Operators that prepare text corpora for training language models, and the pipeline's queries over them."""

import sys

from jobloom.operators.tasks import ship_by_value

# Task functions are sent to the Python workers by value, so the workers need not have this package.
ship_by_value(sys.modules[__name__])
