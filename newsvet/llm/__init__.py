"""Corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Document operators read the ``doc_id`` (integer) and ``text`` columns, and some also read ``lang``.
They ignore all other columns, regardless of name, and return an empty result for empty input.

Task code is pickled by value, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
