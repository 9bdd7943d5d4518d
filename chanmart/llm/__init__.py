"""Text operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to
the tables of a folder. Functions that run on executors travel with the job, so executors
need numpy, pyarrow and the named third-party libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
