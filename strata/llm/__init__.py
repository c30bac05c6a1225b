"""Operators that turn web pages and documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator states otherwise:

* null text is treated as an empty string, and text is never truncated;
* every input row produces a result, including duplicate rows and rows with a null ``doc_id``;
* other columns are ignored, and any that shares a name with an output column is overwritten;
* empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
