"""Scalar expression helpers.

They take and return Spark SQL expression strings, so they are composable, work in ``selectExpr``,
``where`` and ``spark.sql``, and need only one JVM call for a thirty-column projection.
"""
