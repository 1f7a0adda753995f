"""A Spark test bench for a student-support assistant.

It loads student records, finds eligible accounts for each test, pairs questions with the assistant's replies,
scores the answers and exports the associated traces.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
