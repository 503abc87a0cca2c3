"""Operators that prepare a corpus for training a language model.

All operators follow the same conventions. Unused columns are passed through, or ignored if the
output has a different grain. An input column with the same name as an output column is
overwritten. Results never depend on input order or partitioning.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
