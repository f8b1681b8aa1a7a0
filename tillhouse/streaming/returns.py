"""Match returns in the live feed to their original sales, regardless of arrival order."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, lit, when

from tillhouse.functions import rules
from tillhouse.functions.dates import calendar_date, days
from tillhouse.operators.asof import asof_join
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.cleaning import cast_types
from tillhouse.scratch import checkpoint_with_metrics
from tillhouse.sources.changelog import AppendLog, KeyedTable, get_covering_periods
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import BatchReport, run_stream

RETURN_WINDOW_DAYS = 30
PURCHASE_KEYS = ("customer_id", "stock_code")

RETURNABLE_SALES = Table(
    "state",
    "returnable_sales",
    "message_id bigint, customer_id bigint, stock_code string, invoicedate timestamp_ntz",
    time="invoicedate",
)
RETURN_MATCHES = Table(
    "live",
    "return_matches",
    "return_id bigint, customer_id bigint, stock_code string, returned_at timestamp_ntz, "
    "sale_id bigint, sold_at timestamp_ntz",
    keys=("return_id",),
    time="returned_at",
)


def keep_return_matches(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> list[BatchReport]:
    """Match each return to the customer's latest purchase of that stock code in the prior 30 days.

    A stream-stream join would pair each return with every candidate sale and could not retract a
    match. Instead, each batch matches its own returns and rematches those that its sales could
    affect. Only stored rows within 30 days of the batch's lines are read. Matching a redelivered
    message is idempotent.
    """
    lines = cast_types(feed.filter(rules.is_sale() | rules.is_return())).select(
        "message_id",
        "customer_id",
        col("stockcode").alias("stock_code"),
        "invoicedate",
        (col("quantity") < 0).alias("is_return"),
    )
    return run_stream(warehouse, RETURN_MATCHES.name, lines, _store_matches, every)


def _store_matches(warehouse: Warehouse, lines: DataFrame, batch: int) -> None:
    history = AppendLog(warehouse, RETURNABLE_SALES)
    matches = KeyedTable(warehouse, RETURN_MATCHES)
    lines, sale_metrics = checkpoint_with_metrics(
        lines, days=_collect_dates(~col("is_return"))
    )
    sales = lines.filter("NOT is_return").drop("is_return").dropna()
    history.write(sales, batch)

    sale_ranges = sales.groupBy(*PURCHASE_KEYS).agg(
        F.min("invoicedate").alias("first"), F.max("invoicedate").alias("last")
    )
    periods = get_covering_periods(
        map(date.fromisoformat, sale_metrics["days"].split()), after=RETURN_WINDOW_DAYS
    )
    affected_returns = (
        lookup_join(matches.versions(batch, during=periods), sale_ranges, PURCHASE_KEYS)
        .filter(
            col("returned_at").between(
                col("first"), col("last") + days(RETURN_WINDOW_DAYS)
            )
        )
        .select("return_id", *PURCHASE_KEYS, "returned_at")
    )
    returns = (
        lines.filter("is_return").drop("is_return").union(affected_returns).distinct()
    )
    returns, return_metrics = checkpoint_with_metrics(
        returns, days=_collect_dates(lit(True))
    )

    return_dates = map(date.fromisoformat, return_metrics["days"].split())
    candidates = history.read(
        batch + 1, during=get_covering_periods(return_dates, before=RETURN_WINDOW_DAYS)
    )
    matched = asof_join(
        returns, candidates, PURCHASE_KEYS, "invoicedate", col("message_id")
    )
    valid_match = when(
        col("match.time") + days(RETURN_WINDOW_DAYS) >= col("invoicedate"), col("match")
    )
    updates = matched.select(
        col("message_id").alias("return_id"),
        *PURCHASE_KEYS,
        col("invoicedate").alias("returned_at"),
        valid_match["payload"].alias("sale_id"),
        valid_match["time"].alias("sold_at"),
    )
    matches.upsert(updates, batch)


def _collect_dates(condition: Column) -> Column:
    """Aggregate the distinct dates of rows matching `condition` into a space-separated string.

    The result size is bounded by the number of calendar days, not the number of rows.
    """
    return concat_ws(
        " ", collect_set(when(condition, calendar_date())).cast("array<string>")
    )
