"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. All operators follow the same conventions:

* Null text is treated as an empty string, and texts are never truncated.
* An empty input produces an empty result with the normal output schema.
* An output column overwrites any input column of the same name. Other input columns never
  cause conflicts, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
