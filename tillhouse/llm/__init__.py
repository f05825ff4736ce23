"""Text preprocessing for language model training: deduplication, filtering, scanning and packing.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. All operators handle edge cases consistently:

* Null text is treated as an empty string, and an empty corpus produces an empty result.
* Texts are never split, so task memory scales with the longest text.
* Operators that add columns overwrite existing columns of the same name and preserve all others.
* Operators that evaluate each text independently keep every row, regardless of its ``doc_id``.
* Operators that compare documents require unique IDs. They drop rows with a null ``doc_id`` and deduplicate
  by ``doc_id``, keeping the row whose text sorts last.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
