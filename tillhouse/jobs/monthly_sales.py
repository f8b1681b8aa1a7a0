"""Monthly sales aggregates, restated one partition at a time for late-arriving lines.

Orders are a non-additive distinct count, so each month's invoices are stored in a state table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from tillhouse.functions.dates import month_start, period_label
from tillhouse.functions.money import to_decimal, decimal_sum, to_money
from tillhouse.operators.joins import filter_history_by_keys
from tillhouse.plans import cleaning
from tillhouse.scratch import checkpoint
from tillhouse.session import run_concurrently, create_local_dataframe
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

MONTHLY_SALES = Table(
    "gold",
    "monthly_sales",
    "revenue_before double, revenue double, orders bigint, status string, period string",
)
BOOKED_INVOICES = Table(
    "state", "monthly_invoices", "invoice string, booked decimal(38,4), period string"
)
LATE_LINES = Table(
    "state",
    "monthly_late_lines",
    "message_id bigint, invoice string, late decimal(38,4), period string",
)


def summarise_months(warehouse: Warehouse, sales: DataFrame) -> dict[str, int]:
    """Rebuild `gold.monthly_sales` from `sales` and clear all previously recorded late lines."""
    invoices = checkpoint(
        cleaning.filter_dated_sales(sales)
        .groupBy(month_start().alias("month"), "invoice")
        .agg(decimal_sum("total_price").alias("booked"))
        .select("invoice", "booked", period_label("month").alias("period"))
    )
    empty_df = create_local_dataframe(warehouse.spark, [], LATE_LINES.schema)
    month_count, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            MONTHLY_SALES, _aggregate_months(invoices, empty_df), "period"
        ),
        lambda: warehouse.replace(BOOKED_INVOICES, invoices, "period"),
        lambda: warehouse.replace(LATE_LINES, empty_df, "period"),
    )
    return {MONTHLY_SALES.name: month_count}


def is_summarised(warehouse: Warehouse) -> bool:
    """Return whether all tables written by `summarise_months` exist."""
    return all(map(warehouse.has, (MONTHLY_SALES, BOOKED_INVOICES, LATE_LINES)))


def restate_months(warehouse: Warehouse, feed: DataFrame) -> list[str]:
    """Recompute the months that have unprocessed sales in the feed and return their periods.

    Late lines are recorded last, so a retry after a failure reprocesses them and overwrites the
    same partitions.
    """
    warehouse.recover(LATE_LINES)
    processed = warehouse.read(LATE_LINES)
    sales = cleaning.filter_dated_sales(cleaning.clean_transactions(feed))
    messages = sales.select(
        "message_id", "invoice", "total_price", month_start().alias("month")
    )
    new_lines = checkpoint(
        messages.distinct()
        .join(
            filter_history_by_keys(processed, messages, "message_id"),
            "message_id",
            "left_anti",
        )
        .select(
            "message_id",
            "invoice",
            to_decimal("total_price").alias("late"),
            period_label("month").alias("period"),
        )
    )
    periods = sorted(
        row.period for row in new_lines.select("period").distinct().collect()
    )
    if periods:
        period_filter = col("period").isin(periods)
        booked = warehouse.read(BOOKED_INVOICES).filter(period_filter)
        months = _aggregate_months(
            booked, processed.filter(period_filter).unionByName(new_lines)
        )
        warehouse.replace_partitions(MONTHLY_SALES, months, "period", periods)
        warehouse.append(LATE_LINES, new_lines, partition_by="period")
    return periods


def read_months(warehouse: Warehouse) -> DataFrame:
    """Read the monthly sales table with `period` as the first column."""
    months = warehouse.read(MONTHLY_SALES)
    return months.select("period", *months.drop("period").columns)


def _aggregate_months(booked: DataFrame, late_lines: DataFrame) -> DataFrame:
    status = (
        when(count("message_id") == 0, "unchanged")
        .when(count("message_id") == count("*"), "new")
        .otherwise("restated")
    )
    return (
        booked.unionByName(late_lines, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            to_money(F.sum("booked")).alias("revenue_before"),
            to_money(F.sum(coalesce("booked", "late"))).alias("revenue"),
            count_distinct("invoice").alias("orders"),
            status.alias("status"),
        )
    )
