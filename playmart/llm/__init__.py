"""Operators that prepare text corpora for training language models.

Documents are rows with `doc_id` (bigint) and `text` (string). Reports read only these two columns,
and filters preserve the input schema, so additional columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so it ships with tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
