"""Queries that replay archived input through a streaming job and return its final table."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.common import (
    stage_workbooks,
    create_warehouse,
    read_sales,
    compute_rfm_scores,
)
from tillhouse.schemas import LINE_COLUMNS
from tillhouse.sources.changelog import KeyedTable
from tillhouse.sources.inputs import read_input
from tillhouse.sources.tables import CLEANED_TRANSACTIONS, RAW_LINES
from tillhouse.streaming import lapses, loading, returns, totals, winback
from tillhouse.streaming.feed import replay_feed

REPLAY_BATCHES = 3


def stream_ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each workbook from a folder exactly once and return the bronze table."""
    warehouse = create_warehouse(spark)
    folder, file_count = stage_workbooks(spark, data_dir)
    loading.ingest_workbooks(
        warehouse, folder, files_per_batch=math.ceil(file_count / REPLAY_BATCHES) or 1
    )
    return warehouse.read(RAW_LINES).select("workbook_id", *LINE_COLUMNS)


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, deduplicate redelivered messages and return the silver table."""
    warehouse = create_warehouse(spark)
    loading.clean_feed(warehouse, _replay_line_feed(spark, data_dir))
    return warehouse.read(CLEANED_TRANSACTIONS)


def stream_customer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's last purchase, frequency, spend and country from the feed."""
    warehouse = create_warehouse(spark)
    totals.keep_customer_measures(warehouse, _replay_line_feed(spark, data_dir))
    return KeyedTable(warehouse, totals.CUSTOMER_MEASURES).read()


def stream_daily_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue and order counts per sale date and country from the feed."""
    warehouse = create_warehouse(spark)
    totals.keep_daily_country_sales(warehouse, _replay_line_feed(spark, data_dir))
    return KeyedTable(warehouse, totals.DAILY_COUNTRY_SALES).read()


def stream_winback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for at-risk and lost customers with a new purchase in the feed."""
    warehouse = create_warehouse(spark)
    winback.store_watch_list(warehouse, compute_rfm_scores(read_sales(spark, data_dir)))
    winback.keep_winback_alerts(warehouse, _replay_line_feed(spark, data_dir))
    return winback.read_winback_alerts(warehouse)


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a customer in the feed went 30 days without a purchase."""
    warehouse = create_warehouse(spark)
    lapses.keep_lapse_alerts(warehouse, _replay_line_feed(spark, data_dir))
    return lapses.read_lapse_alerts(warehouse)


def stream_return_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return in the feed to the recent sale it reverses, regardless of arrival order."""
    warehouse = create_warehouse(spark)
    returns.keep_return_matches(warehouse, _replay_line_feed(spark, data_dir))
    return KeyedTable(warehouse, returns.RETURN_MATCHES).read()


def _replay_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_feed(read_input(spark, data_dir, "line_feed"), REPLAY_BATCHES)
