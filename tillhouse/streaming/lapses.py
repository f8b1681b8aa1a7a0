"""Lapse alerts for customers with no purchases for 30 days."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    get,
    inline,
    sort_array,
    struct,
    transform,
)

from tillhouse.functions.dates import calendar_date, days, timestamp_literal
from tillhouse.operators.joins import LookupTable
from tillhouse.plans.cleaning import clean_transactions, filter_dated_sales
from tillhouse.scratch import checkpoint, checkpoint_with_metrics
from tillhouse.session import run_concurrently
from tillhouse.sources.changelog import KeyedTable
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import BatchReport, run_stream

LAPSE_DAYS = 30

ACTIVE_SPELLS = Table(
    "state",
    "active_spells",
    "customer_id bigint, spells array<struct<first: timestamp_ntz, last: timestamp_ntz>>, "
    "latest timestamp_ntz",
    keys=("customer_id",),
    time="latest",
)
LAPSE_ALERTS = Table(
    "live",
    "lapse_alerts",
    "customer_id bigint, lapses array<struct<"
    "last_purchase: timestamp_ntz, lapsed_at: timestamp_ntz, next_purchase: timestamp_ntz>>",
    keys=("customer_id",),
)


def keep_lapse_alerts(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> list[BatchReport]:
    """Maintain an alert for each time a customer goes 30 days without a purchase.

    Per-customer state is a list of activity sessions (`spells`), which stays small because they
    are over 30 days apart. A late-arriving sale can extend or merge sessions, retracting the alert
    between them. Redelivery is idempotent, so message IDs do not need to be stored.
    """
    sales = filter_dated_sales(clean_transactions(feed)).select(
        "customer_id", "invoicedate"
    )
    return run_stream(warehouse, LAPSE_ALERTS.name, sales, _store_lapses, every)


def read_lapse_alerts(warehouse: Warehouse) -> DataFrame:
    """Return one row per lapse, with the preceding purchase and the next purchase, if any."""
    return (
        KeyedTable(warehouse, LAPSE_ALERTS)
        .read()
        .select("customer_id", inline("lapses"))
    )


def _store_lapses(warehouse: Warehouse, sales: DataFrame, batch: int) -> None:
    state = KeyedTable(warehouse, ACTIVE_SPELLS)
    daily = sales.groupBy("customer_id", calendar_date().alias("day")).agg(
        F.min("invoicedate").alias("first"), F.max("invoicedate").alias("last")
    )
    activity, metrics = checkpoint_with_metrics(
        daily.drop("day"), latest=F.max("last").cast("string")
    )
    # The watermark is the latest sale time seen so far. Inactive customers lapse as it advances.
    prev_watermark = state.note(batch)
    watermark = max(filter(None, (prev_watermark, metrics["latest"])), default=None)
    affected = activity.select("customer_id")
    if prev_watermark and watermark > prev_watermark:
        date_range = [
            date.fromisoformat(t[:10]) - timedelta(LAPSE_DAYS)
            for t in (prev_watermark, watermark)
        ]
        affected = affected.union(
            state.versions(batch, during=[date_range]).select("customer_id")
        )

    prev_state = state.read(batch, only=LookupTable(affected.distinct(), "customer_id"))
    intervals = activity.unionByName(prev_state.select("customer_id", inline("spells")))
    sessions = checkpoint(_merge_active_spells(intervals))
    lapses = sessions.select(
        "customer_id", _detect_lapses(timestamp_literal(watermark)).alias("lapses")
    )
    run_concurrently(
        warehouse.spark,
        lambda: state.upsert(sessions, batch, note=watermark),
        lambda: KeyedTable(warehouse, LAPSE_ALERTS).upsert(lapses, batch),
    )


def _merge_active_spells(intervals: DataFrame) -> DataFrame:
    """Sessionize each customer's intervals (at most two per day) using a 30-day inactivity gap."""
    window = Window.partitionBy("customer_id").orderBy("first", "last")
    max_prev_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.withColumn(
            "after_gap", col("first") > max_prev_end + days(LAPSE_DAYS)
        )
        .withColumn("spell", count_if("after_gap").over(window))
        .groupBy("customer_id", "spell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("customer_id")
        .agg(
            sort_array(collect_list(struct("first", "last"))).alias("spells"),
            F.max("last").alias("latest"),
        )
    )


def _detect_lapses(watermark: Column) -> Column:
    candidates = transform(
        "spells",
        lambda session, index: struct(
            session["last"].alias("last_purchase"),
            (session["last"] + days(LAPSE_DAYS)).alias("lapsed_at"),
            get("spells", index + 1)["first"].alias("next_purchase"),
        ),
    )
    return F.filter(candidates, lambda lapse: lapse["lapsed_at"] < watermark)
