"""Operators that prepare text for training language models.

All operators follow these conventions and document their own edge cases:

- Documents have a ``doc_id`` and a ``text``. Null text is treated as empty. IDs may be null or
  duplicated, and an empty input produces an empty result with the usual schema.
- Annotation operators return every input row once, with all its columns. An input column with
  the same name as an added column is overwritten. No other column name is reserved.
- The input is scanned more than once, so pass a materialized table, optionally filtered or projected.
- Intermediate results are written to the shared scratch directory, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
