"""Operators that prepare text and vector collections for model training.

Each module holds one operator on DataFrames; `jobs` has their runnable form
over a folder of tables.  Nothing else in the library depends on this package.
"""
