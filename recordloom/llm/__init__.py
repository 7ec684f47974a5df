"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise: null text is
treated as empty; every row is a document, even if its id is null or duplicated; text is never
truncated; additional columns may have any name; and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
