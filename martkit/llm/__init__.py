"""Text operators for preparing language-model training data."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks are shipped with their code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
