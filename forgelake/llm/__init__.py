"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``; some also read ``lang`` or ``source``.
Other columns never affect the result. Output columns overwrite existing columns of the same name.
Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value so it ships with tasks and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
