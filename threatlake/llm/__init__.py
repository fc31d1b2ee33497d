"""Prepare text and embeddings for language model training: filtering, deduplication, mixing and packing.

The operators take DataFrames of documents `(doc_id, text, ...)` or of vectors `(vec_id, embedding, ...)`.
`queries` applies each of them to the tables of a data folder. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its functions ship with each task and it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
