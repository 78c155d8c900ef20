"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. ``jobs`` applies each operator to a directory
of tables, and ``python -m halfstar.llm`` runs those jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
