"""Operators that prepare a text corpus for training language models.

Documents have an integer ``doc_id`` and a ``text`` column. Operators select only the columns they
need, so other input columns never collide with intermediate or output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
