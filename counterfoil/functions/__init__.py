"""Column expressions that use Spark built-ins, with a Python fallback for JSON that Spark cannot parse.

A `str` argument that represents a value accepts a column name or any other SQL expression.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that Python tasks can run without this package installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
