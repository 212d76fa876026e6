"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` and follows these rules:

- It returns one row per input row, so duplicates are preserved and empty input gives empty output.
- Null text is treated as empty, and a null ``doc_id`` passes through. Text is never truncated.
- Extra columns are ignored regardless of name. The ``drop_`` and ``redact_`` variants return them unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
