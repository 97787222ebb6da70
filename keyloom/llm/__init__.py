"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise,
null text is treated as empty, every row gets its own result even if its id is null or duplicated, texts are not
truncated, and other columns are neither read nor overwritten, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle kernels and models by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
