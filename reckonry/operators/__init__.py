"""Transformations that take DataFrames and an explicit run date and return DataFrames.

Operators do not read or publish tables. A few trigger Spark jobs when called, because they
checkpoint a reused intermediate result or measure the small side of a join.
"""
