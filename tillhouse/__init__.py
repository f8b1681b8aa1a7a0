"""A Spark retail sales warehouse that builds customer scores and reports from invoice lines."""

__version__ = "0.1.0"
