"""Scalar SQL expression builders that use only Spark's built-in functions.

Each function takes SQL expressions, usually column names, and returns a SQL expression for use in
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``.
"""
