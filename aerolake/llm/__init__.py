"""Operators that prepare text corpora for training language models.

Each module holds one operator: it takes DataFrames, ignores columns that it
does not name, and returns new DataFrames. Functions that take
``(spark, base)`` apply an operator to a whole landed table.
"""

import sys

from aerolake.session import ship_by_value

# Python tasks get these modules' functions by value, so executors need only
# NumPy, Arrow and the tokenizer library.
ship_by_value(sys.modules[__name__])
