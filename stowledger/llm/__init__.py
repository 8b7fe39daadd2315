"""Text preprocessing for language model training: filtering, deduplication, decontamination and mixing.

Every operator takes a DataFrame of documents with at least `doc_id` and `text`. See `corpus.Corpus` for how
nulls, duplicate rows and extra columns are handled. The rest of the library does not depend on this package.

Task code is pickled by value, so executors need NumPy, PyArrow, xxhash and pyahocorasick installed,
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
