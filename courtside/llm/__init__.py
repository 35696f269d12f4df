"""Preparation of text corpora and embeddings for language-model training.

Each module holds one operator on DataFrames; ``courtside.llm.jobs`` applies them to the tables of
a folder.  Functions of this package that run inside tasks travel with the job, so executors need
only Spark, numpy and pyarrow (and ``tokenizers`` or ``xxhash`` where an operator says so).
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
