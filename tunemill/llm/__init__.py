"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Nothing else in the library imports this package. Its array code is pickled by value and shipped
with each task, so executors need numpy, pyarrow and tokenizers, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
