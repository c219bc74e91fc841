"""Metric operators. Each takes DataFrames and plain arguments and returns a
lazy DataFrame."""
