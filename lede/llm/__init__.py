"""Preparing document collections for language-model training.

Every operator takes a DataFrame of documents (an id and a text column, any
others are ignored) and runs as Spark jobs. ``lede.llm.jobs`` applies them with
production settings to the ``documents`` table of a folder.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with its UDFs, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
