"""Operators that turn documents and conversations into training data for language models.

Documents are rows with a ``text`` column. Operators that work across documents also require a ``doc_id``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
