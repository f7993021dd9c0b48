"""Preparation of language-model training data: filters, near-duplicates, redaction, mixing and packing."""

import sys

from pyspark import cloudpickle

# Tasks carry the functions they run, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
