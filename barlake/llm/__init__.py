"""Operators that turn raw text into training data for language models.

Nothing else in barlake imports this package. Its operators take DataFrames with a string column ``text`` and,
where rows need an identifier, an integer ``doc_id``. Unless its docstring says otherwise, an operator treats
null text as empty, returns an empty result for empty input, and passes all other columns through, except that a
result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need barlake installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
