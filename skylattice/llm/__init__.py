"""Prepare text corpora for language model training: filter, deduplicate, mix and pack.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Other columns pass through unchanged,
unless an output column with the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
