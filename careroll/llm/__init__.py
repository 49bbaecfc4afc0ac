"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, documents have ``doc_id`` and ``text`` columns, null text is treated as
empty, and a column added by an operator overwrites any input column of the same name.

Functions that run in Python workers are pickled by value, so executors need numpy, pyarrow, xxhash
and the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
