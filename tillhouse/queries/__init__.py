"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that run a job use a new warehouse in the cluster's shared directory, so existing
warehouses are never affected. Equivalent SQL statements are in `sql/` for queries that can be
expressed in plain SQL.
"""
