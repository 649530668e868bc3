"""Preparing text for language-model training: filters, de-duplication, search, packing.

Each module holds one operation over a DataFrame of documents, vectors or pages. Functions
that run inside Spark tasks are sent to the executors by value, so executors need NumPy and
PyArrow but not this package; toxicity also needs ahocorasick, packing and token counts tokenizers and regex,
and token alignment sentencepiece as well.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
