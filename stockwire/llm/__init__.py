"""Text corpus preprocessing for language model training.

Operators take DataFrames and read only their documented columns, so extra input columns never
collide with internal ones. A *document* is a row with an integer `doc_id` and a `text`. Null text
is treated as empty. Each id identifies one text; each operator documents how it handles duplicate
rows and null ids. `queries` applies the operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
