"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames, reads only the columns listed in its docstring and ignores all
others, regardless of their names. Nothing else in ``ringtrace`` depends on this package.
"""
