"""Operators that turn raw text, web pages and conversations into language-model training data.

A document table has the columns `doc_id` and `text`. Unless an operator documents otherwise:

- Every row is a document. Duplicate rows count separately, and ids may be null or non-unique.
- Null text is treated as an empty string, and text is always processed in full.
- Other columns pass through. An output column replaces any input column with the same name.
- Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
