"""Operators that prepare a text corpus for training language models.

All operators read a documents table with an integer ``doc_id`` and a ``text``, and handle edge cases the same way:

- Null text is treated as an empty string. Texts are never truncated on read; a task holds a few megabytes of text
  in memory at a time, or a single text if that is larger.
- A null ``doc_id`` stays null in the output and sorts last.
- Per-document outputs have one row for every input row, including duplicate rows.
- Columns that an operator does not reference never affect it. If it passes them through, its output columns
  overwrite any with the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
