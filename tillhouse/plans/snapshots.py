"""Month-end snapshots of customer RFM scores and segment migration between snapshots."""

from collections.abc import Collection
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lag,
    last_day,
    lead,
    lit,
    when,
)

from tillhouse.functions.dates import calendar_date, elapsed_days
from tillhouse.functions.money import decimal_sum, money_sum, to_money
from tillhouse.functions.scores import SEGMENTS
from tillhouse.plans.cleaning import filter_dated_sales
from tillhouse.plans.rfm import (
    MEASURE_COLUMNS,
    reference_time,
    score_customers_by_group,
)
from tillhouse.scratch import materialize_to_parquet
from tillhouse.session import create_local_dataframe

NEW_CUSTOMER_SEGMENT = "New"


class CustomerHistory:
    """Cumulative totals per customer at the end of each month in which they made a purchase.

    Sales are aggregated and materialized once, then reused for any number of snapshots.
    `dates` holds the last day of each month with a sale.
    """

    def __init__(self, sales: DataFrame):
        self._totals = materialize_to_parquet(
            _compute_cumulative_totals(filter_dated_sales(sales))
        )
        latest_sale_by_month = self._totals.groupBy("month_end").agg(
            F.max("last_purchase")
        )
        self._latest_sale = dict(latest_sale_by_month.collect())
        self.dates: list[date] = sorted(self._latest_sale)

    def snapshots(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return customer measures and scores as of each of `dates` (default: all month ends)."""
        dates = self.dates if dates is None else list(dates)
        latest_sale_by_month = create_local_dataframe(
            self._totals.sparkSession,
            [(day, self._latest_sale[day]) for day in dates],
            "snapshot_date date, latest_sale timestamp_ntz",
        )
        # Totals are valid from one purchase month up to, but excluding, the customer's next one.
        valid_dates = F.filter(
            lit(dates).cast("array<date>"),
            lambda day: (day >= col("month_end"))
            & (isnull("until") | (day < col("until"))),
        )
        snapshot_totals = self._totals.withColumn("snapshot_date", explode(valid_dates))
        recency = elapsed_days("last_purchase", reference_time(col("latest_sale")))
        measures = snapshot_totals.join(
            broadcast(latest_sale_by_month), "snapshot_date"
        ).withColumn("recency", recency)
        scored = score_customers_by_group(measures, "snapshot_date")
        return scored.select(
            "snapshot_date", "customer_id", *MEASURE_COLUMNS, "rfm_score", "segment"
        )


def compute_segment_migration(snapshots: DataFrame) -> DataFrame:
    """Aggregate customer counts and spend by segment transition between consecutive snapshots."""
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    transitions = snapshots.select(
        "snapshot_date",
        lag("segment", default=NEW_CUSTOMER_SEGMENT)
        .over(customer_window)
        .alias("from_segment"),
        col("segment").alias("to_segment"),
        "monetary",
    )
    return transitions.groupBy("snapshot_date", "from_segment", "to_segment").agg(
        count("*").alias("customers"), money_sum("monetary").alias("monetary")
    )


def project_segment_sizes(migration: DataFrame, horizon_months: int = 12) -> DataFrame:
    """Forecast monthly customer counts per segment using a Markov chain of past transitions.

    Spark aggregates the transitions to at most 42 rows; only the matrix arithmetic on that result
    runs on the driver.
    """
    is_latest = col("snapshot_date") == F.max("snapshot_date").over(
        Window.partitionBy()
    )
    transition_totals = (
        migration.withColumn("current", when(is_latest, col("customers")).otherwise(0))
        .groupBy("from_segment", "to_segment")
        .sum("customers", "current")
    )
    transition_counts, segment_sizes = np.zeros(
        (len(SEGMENTS), len(SEGMENTS))
    ), np.zeros(len(SEGMENTS))
    for (
        from_segment,
        to_segment,
        total_count,
        current_count,
    ) in transition_totals.collect():
        segment_sizes[SEGMENTS.index(to_segment)] += current_count
        if from_segment != NEW_CUSTOMER_SEGMENT:
            transition_counts[
                SEGMENTS.index(from_segment), SEGMENTS.index(to_segment)
            ] = total_count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = []
    for months_ahead in range(1, horizon_months + 1) if segment_sizes.any() else ():
        segment_sizes = segment_sizes @ transition_matrix
        rows += [
            (months_ahead, *entry)
            for entry in zip(SEGMENTS, segment_sizes.tolist(), strict=True)
        ]
    schema = "months_ahead int, segment string, expected_customers double"
    return create_local_dataframe(migration.sparkSession, rows, schema)


def _compute_cumulative_totals(sales: DataFrame) -> DataFrame:
    month_end = last_day(calendar_date()).alias("month_end")
    monthly_spend = sales.groupBy("customer_id", month_end).agg(
        F.max("invoicedate").alias("last_purchase"),
        decimal_sum("total_price").alias("spend"),
    )
    # Count each invoice toward frequency once, in the month of its earliest line.
    new_invoice_counts = (
        sales.filter("invoice IS NOT NULL")
        .groupBy("customer_id", "invoice")
        .agg(F.min("invoicedate").alias("invoicedate"))
        .groupBy("customer_id", month_end)
        .count()
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_end")
    return monthly_spend.join(
        new_invoice_counts, ["customer_id", "month_end"], "left"
    ).select(
        "customer_id",
        "month_end",
        lead("month_end").over(customer_window).alias("until"),
        "last_purchase",
        F.sum(coalesce("count", lit(0))).over(customer_window).alias("frequency"),
        to_money(F.sum("spend").over(customer_window)).alias("monetary"),
    )
