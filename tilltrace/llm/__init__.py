"""Text corpus preparation for language model training: cleaning, deduplication, scoring, mixing.

Unless documented otherwise, operators take a DataFrame with an integer `doc_id` column and a `text`
column, and handle edge cases consistently:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with the same ID and text are one document, and each row receives that document's result.
  Rows with the same ID but different text are separate documents. Null is a valid ID.
- Other columns never affect the result. When they are passed through, an output column overwrites
  any input column with the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
