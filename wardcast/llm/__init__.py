"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and encoding.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text`` column and follows these rules:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with a null ``doc_id`` are kept. When selecting the smallest id, nulls sort last.
- Every input row gets a result, including duplicate rows. Empty input produces empty output.
- Extra columns never affect processing, regardless of their names. Filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
