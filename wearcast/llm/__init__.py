"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns. Each input row is treated as
a separate document, even if its id is null or duplicated, and produces one output row.

Executor-side code is pickled by value, so the library need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
