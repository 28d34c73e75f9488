"""Builders for scalar Spark SQL expressions.

Each function takes a SQL string (usually a column name) and returns a SQL string for use in
``selectExpr``, ``where``, array lambdas or ``spark.sql``. The expressions use only built-in
functions and are independent of the session time zone.
"""
