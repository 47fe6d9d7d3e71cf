"""Operators that turn a web crawl into training data for language models.

Nothing else in the library imports this subpackage. The ``README.md`` in this directory lists the
operators, and ``queries`` applies each one to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
