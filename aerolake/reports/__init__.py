"""Reports on routes, cancellations, delays and the route network.

The functions take DataFrames, so they work the same on Parquet, lake tables and JDBC sources.
Records are not deduplicated, and codes are matched exactly.
"""
