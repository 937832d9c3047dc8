"""Named queries. Each takes a SparkSession and an input data directory, and returns a DataFrame.

Queries that depend on dates or thresholds, or that write tables, also take `Settings`. Where an equivalent
plain SQL query exists, it is stored alongside the PySpark version; see `plans.plain_sql`.
"""
