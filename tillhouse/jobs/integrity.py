"""Integrity checks for the star schema, since Parquet does not enforce key constraints."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tillhouse.sources.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDER_LINE,
    FACT_RFM_CUSTOMER,
    STAR_TABLES,
)
from tillhouse.sources.warehouse import Warehouse

UNIQUE_KEYS = (
    (DIM_CUSTOMER, "customer_id"),
    (DIM_PRODUCT, "product_id"),
    (DIM_PRODUCT, "stock_code"),
    (DIM_DATE, "date_id"),
    (DIM_DATE, "full_date"),
    (FACT_ORDER_LINE, "order_line_id"),
    (FACT_RFM_CUSTOMER, "rfm_id"),
    (FACT_RFM_CUSTOMER, "customer_id"),
)
FOREIGN_KEYS = (
    (FACT_ORDER_LINE, "customer_id", DIM_CUSTOMER, "customer_id"),
    (FACT_ORDER_LINE, "product_id", DIM_PRODUCT, "product_id"),
    (FACT_ORDER_LINE, "invoice_date_id", DIM_DATE, "date_id"),
    (FACT_RFM_CUSTOMER, "customer_id", DIM_CUSTOMER, "customer_id"),
    (FACT_RFM_CUSTOMER, "snapshot_date_id", DIM_DATE, "date_id"),
)


def check_key_constraints(warehouse: Warehouse) -> DataFrame:
    """Return one row per key constraint with the number of rows checked and violations found.

    The 'unique' rule counts null keys and duplicates after the first occurrence. The
    'in_dimension' rule counts rows whose non-null foreign key is missing from the dimension.
    """
    table_dfs = {table: warehouse.read(table) for table in STAR_TABLES}
    row_count, results = col("count"), []
    for table, column in UNIQUE_KEYS:
        violation_count = row_count - isnotnull(column).cast("int")
        key_counts = table_dfs[table].groupBy(column).count()
        results.append(
            _count_violations(key_counts, table.name, column, "unique", violation_count)
        )
    for table, column, dimension, key in FOREIGN_KEYS:
        dimension_keys = table_dfs[dimension].select(col(key).alias("known")).distinct()
        key_counts = table_dfs[table].groupBy(column).count().dropna()
        key_counts = key_counts.join(
            dimension_keys, col(column) == col("known"), "left"
        )
        orphan_count = when(isnull("known"), row_count)
        results.append(
            _count_violations(
                key_counts, table.name, column, "in_dimension", orphan_count
            )
        )
    return reduce(DataFrame.union, results)


def _count_violations(
    key_counts: DataFrame, table: str, column: str, rule: str, violation_count: Column
) -> DataFrame:
    return key_counts.agg(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        lit(rule).alias("rule"),
        coalesce(F.sum("count"), lit(0)).alias("rows_checked"),
        coalesce(F.sum(violation_count), lit(0)).alias("violations"),
    )
