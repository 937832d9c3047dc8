"""Transformations that take DataFrames and parameters, and do not read or publish tables."""
