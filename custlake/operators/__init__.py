"""Operators: pure functions from DataFrames to a DataFrame, one module per business area."""
