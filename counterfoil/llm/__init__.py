"""Prepare text for training language models: filter, deduplicate, redact, tokenize and pack.

Operators take document DataFrames with a `text` column and a numeric `doc_id`. Unless documented otherwise,
an operator processes the full text, treats null text as empty, and returns one output row per input row,
including duplicates. Empty input produces empty output. Added columns overwrite input columns with the
same name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that Python tasks can run without this package installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
