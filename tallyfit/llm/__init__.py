"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with a ``text`` column and, where rows are compared, an
integer ``doc_id``. Filtering and annotation operators pass all other columns through, and added
columns overwrite existing ones of the same name. Intermediate tables are written to the shared
directory under ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
