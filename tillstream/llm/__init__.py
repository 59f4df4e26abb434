"""Operators that turn raw documents into training data for language models.

Documents are DataFrames with an integer `doc_id` and a `text` column. An operator reads only the columns it names.
Added columns overwrite input columns of the same name. Null text is treated as an empty string.
README.md in this folder describes the operators and how they scale.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
