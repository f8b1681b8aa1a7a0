"""Historical aggregates: month-end customer score snapshots and distinct-buyer sketches."""

from collections.abc import Collection
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame

from tillhouse.errors import ConfigurationError
from tillhouse.plans.trends import build_buyer_sketches
from tillhouse.plans.snapshots import CustomerHistory
from tillhouse.plans.star import build_dim_customer
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

RFM_HISTORY = Table(
    "gold",
    "rfm_history",
    "customer_id bigint, recency bigint, frequency bigint, monetary double, rfm_score string, "
    "segment string, snapshot_date date",
)
BUYER_SKETCHES = Table(
    "gold",
    "buyer_sketches",
    "country string, month date, lines bigint, customers binary, orders binary",
)


def backfill_snapshots(
    warehouse: Warehouse,
    sales: DataFrame,
    redo: Collection[date] = (),
    months_per_pass: int = 24,
) -> list[date]:
    """Backfill missing month-end snapshots in `gold.rfm_history` and recompute those in `redo`.

    Months are scored in batches, so an interruption loses at most one batch. An existing snapshot
    picks up late-arriving sales only when listed in `redo`. Returns the dates written.
    """
    history = CustomerHistory(sales)
    if invalid_dates := sorted(set(redo) - set(history.dates)):
        raise ConfigurationError(
            f"{invalid_dates[0]} is not the last day of a month with sales"
        )
    complete_partitions = warehouse.complete_partitions(RFM_HISTORY)
    pending_dates = [
        day
        for day in history.dates
        if day in redo or day.isoformat() not in complete_partitions
    ]
    for batch_dates in batched(pending_dates, months_per_pass):
        warehouse.replace_partitions(
            RFM_HISTORY, history.snapshots(batch_dates), "snapshot_date", batch_dates
        )
    warehouse.folder(RFM_HISTORY).mark()
    return pending_dates


def read_snapshots(warehouse: Warehouse) -> DataFrame:
    """Read `gold.rfm_history` with `snapshot_date` as the first column."""
    history = warehouse.read(RFM_HISTORY)
    return history.select("snapshot_date", *history.drop("snapshot_date").columns)


def store_buyer_sketches(warehouse: Warehouse, sales: DataFrame) -> dict[str, int]:
    """Overwrite `gold.buyer_sketches`.

    `plans.trends.estimate_distinct_buyers` uses these sketches for any range of months.
    """
    sketches = build_buyer_sketches(sales, build_dim_customer(sales))
    return {BUYER_SKETCHES.name: warehouse.replace(BUYER_SKETCHES, sketches)}
