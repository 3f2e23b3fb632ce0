"""Operators that prepare a text corpus for training a language model.

Each operator takes *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column, plus
``lang`` or ``source`` where documented. These rules apply in addition to each operator's own:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, so their names cannot collide with output columns.
- Rows with the same ``doc_id`` are treated as redeliveries of the same document.
- Ties are broken by the smallest ``doc_id``; results never depend on input order or partitioning.

Intermediate tables are materialized in the shared directory so that they survive executor loss. To
clean them up, run the operator and its action inside `bulkframe.sources.folders.temporary_steps`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
