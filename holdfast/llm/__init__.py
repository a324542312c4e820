"""Text corpus preparation for language-model training: extraction, filtering, deduplication, tokenization and layout.

Nothing else in the library imports this package. Its executor-side helpers are pickled by value with each task, so
executors need the third-party libraries but neither this package nor the tokenizer files.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
