"""Audit operators: DataFrame in, DataFrame out, built-in functions only."""
