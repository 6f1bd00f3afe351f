"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators read ``doc_id`` and ``text`` from
a documents table and allow additional columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
