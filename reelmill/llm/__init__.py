"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Texts are never truncated.
- Each input row produces one output row. Rows with the same `doc_id` and text get the same result.
- A null `doc_id` is preserved and sorts last. Null `lang` and `source` are treated as separate categories.
- Columns that the operator does not reference are ignored, regardless of name.
- Empty input produces an empty result with the usual schema.

Words, n-grams and documents are compared by 64-bit hashes.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with each task, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
