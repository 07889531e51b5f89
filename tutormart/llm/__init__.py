"""Operators that turn crawled documents into LLM training data.

Operators take a DataFrame with ``doc_id`` and ``text``, plus ``lang`` or ``source`` where noted.
Null text is treated as an empty string, and empty input produces empty output. Other columns are
passed through or ignored; an input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
