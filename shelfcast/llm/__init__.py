"""Prepare text corpora for training language models: filter, deduplicate, score, mix, tokenize.

Operators take DataFrames with ``doc_id`` and ``text`` columns unless documented otherwise. Row-wise
operators add columns, overwriting any with the same name. Cross-document operators return either
a separate result table or the retained rows with all of their columns unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
