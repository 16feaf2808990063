"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it.

Operators take a DataFrame of documents with a `text` column. Those that compare documents also need
an integer `doc_id`. Output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
