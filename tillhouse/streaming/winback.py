"""Detect at-risk and lost customers who make a new purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillhouse.functions.dates import elapsed_days
from tillhouse.functions.money import to_decimal, to_money
from tillhouse.operators.joins import LookupTable
from tillhouse.plans.cleaning import filter_dated_sales
from tillhouse.scratch import checkpoint
from tillhouse.sources.changelog import KeyedTable
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.feed import new_sales
from tillhouse.streaming.runner import BatchReport, run_stream

WATCHED_SEGMENTS = ("At Risk", "Lost")

WATCH_LIST = Table(
    "state",
    "winback_watch_list",
    "customer_id bigint, segment string, last_purchase timestamp_ntz",
)
WINBACK_ALERTS = Table(
    "live",
    "winback_alerts",
    "customer_id bigint, segment string, returned_at timestamp_ntz, days_away bigint, "
    "revenue decimal(38,4)",
    keys=("customer_id",),
)


def store_watch_list(warehouse: Warehouse, scores_df: DataFrame) -> int:
    """Overwrite the watch list with at-risk and lost customers. Requires a `last_purchase` column."""
    watch_list_df = scores_df.filter(col("segment").isin(*WATCHED_SEGMENTS))
    return warehouse.replace(
        WATCH_LIST, watch_list_df.select("customer_id", "segment", "last_purchase")
    )


def keep_winback_alerts(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> list[BatchReport]:
    """Maintain one alert for each customer on the stored watch list who has purchased again."""
    watch_list = LookupTable(warehouse.read(WATCH_LIST), "customer_id")

    def upsert_alerts(
        batch_warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        winback_sales_df = watch_list.join(checkpoint(batch_df)).filter(
            "invoicedate > last_purchase"
        )
        new_alerts_df = winback_sales_df.select(
            "customer_id",
            "segment",
            col("invoicedate").alias("returned_at"),
            elapsed_days("last_purchase", "invoicedate").alias("days_away"),
            to_decimal("total_price").alias("revenue"),
        )
        alerts_table = KeyedTable(batch_warehouse, WINBACK_ALERTS)
        batch_lookup = LookupTable(
            _aggregate_alerts_by_customer(new_alerts_df), "customer_id"
        )
        existing_df = alerts_table.read(batch_id, only=batch_lookup)
        alerts_table.upsert(
            _aggregate_alerts_by_customer(batch_lookup.table.unionByName(existing_df)),
            batch_id,
        )

    sales_df = new_sales(
        filter_dated_sales(feed), "customer_id", "invoicedate", "total_price"
    )
    return run_stream(warehouse, WINBACK_ALERTS.name, sales_df, upsert_alerts, every)


def read_winback_alerts(warehouse: Warehouse) -> DataFrame:
    """Read each reactivated customer's return time, days inactive and revenue since returning."""
    return (
        KeyedTable(warehouse, WINBACK_ALERTS)
        .read()
        .withColumn("revenue", to_money("revenue"))
    )


def _aggregate_alerts_by_customer(alerts_df: DataFrame) -> DataFrame:
    earliest_alert = F.min(struct("returned_at", "days_away", "segment"))
    return alerts_df.groupBy("customer_id").agg(
        *(
            earliest_alert[name].alias(name)
            for name in ("segment", "returned_at", "days_away")
        ),
        F.sum("revenue").alias("revenue"),
    )
