"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames, reads only the columns listed in its docstring and returns a new
DataFrame, so extra input columns never cause name collisions. Nothing else in the library depends
on this package.
"""
