"""Operators that prepare large text collections for model training.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the tables of a folder.  Nothing else in the
library imports this package.
"""
