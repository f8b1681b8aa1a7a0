"""Readers and writers for input tables, workbooks, the warehouse, SQL databases and CSV."""
