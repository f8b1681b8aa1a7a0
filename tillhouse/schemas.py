"""Schemas of the warehouse's input data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillhouse.errors import MissingColumnsError

# The eight standard columns of an invoice line, with their bronze types.
LINE_TYPES = {
    "invoice": "string",
    "stockcode": "string",
    "description": "string",
    "quantity": "bigint",
    "invoicedate": "timestamp_ntz",
    "price": "double",
    "customer_id": "double",
    "country": "string",
}
LINE_COLUMNS = tuple(LINE_TYPES)
SALE_COLUMNS = (*LINE_COLUMNS, "total_price")

LINE_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in LINE_TYPES.items())
FEED_SCHEMA = f"message_id bigint, arrived_at timestamp_ntz, {LINE_SCHEMA}"


def require_columns(
    df: DataFrame, required_columns: Iterable[str], dataset_name: str
) -> None:
    """Raise `MissingColumnsError` listing any `required_columns` missing from `df`."""
    actual_columns = set(df.columns)
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise MissingColumnsError(
            f"{dataset_name} lack the columns: {', '.join(missing)}"
        )
