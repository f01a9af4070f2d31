"""Operators for turning a text corpus into training data for language models.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns and adds result
columns. A result column overwrites an input column of the same name, and all other columns pass
through. Null text is treated as an empty string, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
