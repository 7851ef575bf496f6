"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames, reads only the columns it is given by name and
returns a DataFrame of its own columns, so further columns of the input never
clash with it.  Nothing outside this subpackage imports it.
"""
