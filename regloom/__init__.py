"""regloom: Spark jobs that turn crawled regulation listings into clean,
deduplicated parent and child tables, with validation, reports and exports.

Python code shipped to executors (the HTML parser, pattern checks) is
serialised by value, so executors need PySpark but not this package.
"""

import sys

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__version__ = "0.1.0"
