"""Corpus preparation for language-model training: extraction, filtering, deduplication and encoding.

Operators take a DataFrame with ``doc_id`` and ``text`` and follow these conventions:

* Reports return one row per input row, including duplicates. Rows with a duplicate or null ``doc_id`` are
  each evaluated on their own text.
* Reports ignore extra columns and filters pass them through unchanged, regardless of their names.
* Texts are never truncated. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
