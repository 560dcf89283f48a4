"""Operators that turn a web crawl into training data for language models.

Documents are DataFrames with an integer `doc_id` and a `text` column. All operators handle edge
cases consistently:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be duplicated or null; each operator documents how it handles such rows.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. When they are passed through, an output column replaces any
  input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with each task so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
