"""Text corpus preparation for language-model training: filtering, deduplication, mixing and output formats.

Operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
