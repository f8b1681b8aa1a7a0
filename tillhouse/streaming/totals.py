"""Running totals of the live feed, aggregated in Spark's state store and upserted after each batch.

Structured Streaming does not support exact distinct counts. Instead, a second branch deduplicates
invoices, and its rows are unioned with the sales and counted in the same aggregation.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, mode

from tillhouse.functions.dates import calendar_date
from tillhouse.functions.money import money_sum
from tillhouse.operators.deduplication import deduplicate_stream
from tillhouse.plans.cleaning import clean_transactions, filter_dated_sales
from tillhouse.sources.changelog import KeyedTable
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.feed import new_sales
from tillhouse.streaming.runner import BatchReport, run_stream

CUSTOMER_MEASURES = Table(
    "live",
    "customer_measures",
    "customer_id bigint, last_purchase timestamp_ntz, frequency bigint, monetary double, "
    "country string",
    keys=("customer_id",),
)
DAILY_COUNTRY_SALES = Table(
    "live",
    "daily_country_sales",
    "sale_date date, country string, lines bigint, late_lines bigint, orders bigint, "
    "revenue double",
    keys=("sale_date", "country"),
)


def keep_customer_measures(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> list[BatchReport]:
    """Maintain each customer's last purchase, frequency, spend and most frequent country.

    The state per customer is three aggregates and one counter per country.
    """
    table = CUSTOMER_MEASURES
    totals_df = (
        _sales_and_new_invoices(feed, table.keys, "invoicedate", "country")
        .groupBy(*table.keys)
        .agg(
            F.max("invoicedate").alias("last_purchase"),
            count("new_invoice").alias("frequency"),
            money_sum("total_price").alias("monetary"),
            mode("country", deterministic=True).alias("country"),
        )
    )
    return run_stream(warehouse, table.name, totals_df, partial(_upsert, table), every)


def keep_daily_country_sales(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> list[BatchReport]:
    """Maintain line counts, orders and revenue by sale date and country, including past dates."""
    table = DAILY_COUNTRY_SALES
    dated_sales_df = filter_dated_sales(feed).withColumn("sale_date", calendar_date())
    totals_df = (
        _sales_and_new_invoices(dated_sales_df, table.keys, "arrived_at")
        .groupBy(*table.keys)
        .agg(
            count("message_id").alias("lines"),
            count_if(calendar_date("arrived_at") > col("sale_date")).alias(
                "late_lines"
            ),
            count("new_invoice").alias("orders"),
            money_sum("total_price").alias("revenue"),
        )
    )
    return run_stream(warehouse, table.name, totals_df, partial(_upsert, table), every)


def _sales_and_new_invoices(
    feed: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Union deduplicated sales with one (`keys`, `new_invoice`) row per distinct key and invoice."""
    invoices_df = clean_transactions(feed).filter("invoice IS NOT NULL")
    invoices_df = invoices_df.select(*keys, col("invoice").alias("new_invoice"))
    sales_df = new_sales(feed, *keys, *columns, "total_price")
    return sales_df.unionByName(
        deduplicate_stream(invoices_df, invoices_df.columns), allowMissingColumns=True
    )


def _upsert(
    table: Table, warehouse: Warehouse, updates_df: DataFrame, batch: int
) -> None:
    KeyedTable(warehouse, table).upsert(updates_df, batch)
