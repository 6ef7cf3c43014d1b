"""Operators that prepare text for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Both are nullable and duplicate rows are allowed.
An operator that adds columns preserves the input columns, overwriting only its documented output columns.

``queries`` applies each operator to a whole table. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
