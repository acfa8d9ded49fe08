"""Text preprocessing for language model training: filtering, deduplication, mixing and encoding.

Operators take documents with an integer ``doc_id`` and a ``text`` column. They read only the
columns listed in their docstrings, so extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
