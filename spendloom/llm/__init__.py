"""Text preprocessing for language model training: filtering, deduplication, redaction, mixing and tokenization.

Operators take *documents*, a DataFrame with ``doc_id`` and ``text``. Operators that add columns overwrite existing
columns of the same name and preserve the rest. Each text is processed in full, so task memory scales with the
longest text. A *word* is a sequence of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
