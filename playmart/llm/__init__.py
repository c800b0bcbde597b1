"""Operators that turn raw text into training data for language models.

The warehouse does not depend on this package. :mod:`playmart.llm.queries` applies the operators to a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
