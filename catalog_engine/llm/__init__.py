"""Operators for preparing language-model training data, and their queries over the stored tables.

Functions that run in tasks are shipped by value, so executors need the Python
packages that an operator uses but not this library on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
