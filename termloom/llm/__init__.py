"""Operators that prepare a corpus of documents for training language models.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Unless its
docstring says otherwise:

- null text is treated as empty, and long texts are never truncated;
- rows with a null id are processed normally and sort after all rows with an id;
- rows that share an id are distinguished by their text, and duplicate rows are preserved;
- empty input produces an empty result with the usual schema;
- other columns never affect the result, and are overwritten if an output has the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
