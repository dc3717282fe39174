"""Data sources and sinks: CSV deliveries, data lake tables and JDBC databases."""
