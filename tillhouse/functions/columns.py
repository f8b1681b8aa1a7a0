"""Helpers for referencing columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a `Column` for either a column or its name, like Spark's built-in functions."""
    return col(value) if isinstance(value, str) else value
