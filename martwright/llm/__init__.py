"""Prepare text corpora for training language models: filter, deduplicate, scan and tokenize.

Operators that evaluate one text at a time are column functions, which avoids name collisions with
the caller's columns. Those that compare documents take a DataFrame with ``doc_id`` and ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
