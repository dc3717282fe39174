"""Arrival delay models: least squares, regression diagnostics and robust variants.

Every pass over flights is a Spark aggregation. Local solvers only use aggregates whose size
depends on the number of features, not on the number of flights.
"""
