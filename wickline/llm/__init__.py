"""Prepare text corpora for training language models.

Every operator reads documents from the columns ``doc_id`` (an integer) and ``text``. Unless
documented otherwise, it returns each input row once with all its columns, and output columns
overwrite input columns of the same name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
