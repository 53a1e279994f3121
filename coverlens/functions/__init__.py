"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings for use in ``selectExpr``, ``where``
or ``pyspark.sql.functions.expr``. Strings compose easily and reach the JVM in a single call
regardless of expression size, which keeps query planning fast for the wide contract tables.
"""
