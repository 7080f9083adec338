"""Column-at-a-time and table-at-a-time operators built from Spark DataFrame operations."""
