"""Prepare text for language model training: extraction, filtering, deduplication and mixing.

Nothing else in the library depends on this package. `docs/corpus.md` describes its operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy, pyarrow and xxhash installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
