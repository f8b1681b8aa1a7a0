"""Enforce the data retention period by deleting inactive customers from every layer."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillhouse.functions.dates import days, timestamp_literal
from tillhouse.functions.rules import has_customer
from tillhouse.jobs.silver import partition_column
from tillhouse.jobs.star_updates import LOADED_LINES
from tillhouse.operators.joins import LookupTable
from tillhouse.sources import tables
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RETENTION_DAYS = 365
CUSTOMER_KEY = "_customer"
# Dormancy is derived from bronze, so purge it last to let a retry find the same customers.
CUSTOMER_TABLES = (
    tables.FACT_RFM_CUSTOMER,
    LOADED_LINES,
    tables.DIM_CUSTOMER,
    tables.CLEANED_TRANSACTIONS,
    tables.RAW_LINES,
)


def erase_dormant_customers(
    warehouse: Warehouse, retention_days: int = RETENTION_DAYS
) -> dict[str, int]:
    """Delete all rows for dormant customers and return the deleted row count per table.

    A customer is dormant if their latest dated bronze row, whether or not it is a sale, is more
    than `retention_days` before the latest sale. All other rows keep their values, ids and scores.
    """
    for table in CUSTOMER_TABLES:
        warehouse.recover(table)
    dormant = LookupTable(_dormant_customers(warehouse, retention_days), CUSTOMER_KEY)
    deleted_counts = {}
    for table in CUSTOMER_TABLES:
        df = with_customer_key(warehouse.read(table))
        deleted_counts[table.name] = dormant.join(df, "left_semi").count()
        if deleted_counts[table.name]:
            partition_col = (
                partition_column(warehouse)
                if table == tables.CLEANED_TRANSACTIONS
                else None
            )
            warehouse.rewrite(
                table, dormant.join(df, "left_anti").drop(CUSTOMER_KEY), partition_col
            )
        for folder in warehouse.leftovers(table):
            log.warning(
                "%s is left from an earlier job and may hold erased rows", folder
            )
    return deleted_counts


def with_customer_key(df: DataFrame) -> DataFrame:
    """Add `CUSTOMER_KEY`: the customer id parsed as in the cleaning step, or null for a guest."""
    customer_id = when(has_customer(), col("customer_id").try_cast("bigint"))
    return df.withColumn(CUSTOMER_KEY, customer_id)


def _dormant_customers(warehouse: Warehouse, retention_days: int) -> DataFrame:
    latest = F.max("invoicedate").alias("latest")
    (latest_sale,) = (
        warehouse.read(tables.CLEANED_TRANSACTIONS).agg(latest.cast("string")).first()
    )
    cutoff = timestamp_literal(latest_sale) - days(retention_days)
    customers = (
        with_customer_key(warehouse.read(tables.RAW_LINES))
        .groupBy(CUSTOMER_KEY)
        .agg(latest)
    )
    return customers.filter(col("latest") < cutoff).select(CUSTOMER_KEY).dropna()
