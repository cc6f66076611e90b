"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and reads only the columns it specifies, so extra columns never
collide with its own. Ids may be null or duplicated, and tables may be empty; each operator's
docstring describes its output in those cases. Nothing else in the library depends on this package.
"""
