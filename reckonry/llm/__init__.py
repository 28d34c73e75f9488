"""Prepare a text corpus for language model training: filter, deduplicate, tokenize and pack.

Operators take a DataFrame with ``doc_id`` and ``text``; ``corpus`` documents their shared
edge-case handling. ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
