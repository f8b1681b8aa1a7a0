"""Update customer scores incrementally from feed batches, without rescanning historical sales."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from tillhouse.errors import TableUnavailableError, TillhouseError
from tillhouse.operators.joins import LookupTable, filter_history_by_keys
from tillhouse.plans import cleaning, rfm
from tillhouse.scratch import checkpoint, checkpoint_with_metrics
from tillhouse.session import run_concurrently, create_local_dataframe
from tillhouse.sources.changelog import AppendLog, KeyedTable
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SEEN_MESSAGES = Table("state", "scored_messages", "message_id bigint")
SEEN_INVOICES = Table("state", "scored_invoices", "customer_id bigint, invoice string")
CUSTOMER_TOTALS = Table(
    "state",
    "customer_totals",
    "customer_id bigint, last_purchase timestamp_ntz, frequency bigint, spend decimal(38,4)",
    keys=("customer_id",),
)
BASELINE_SEGMENTS = Table(
    "state", "starting_segments", "customer_id bigint, previous_segment string"
)
CUSTOMER_SCORES = Table(
    "gold",
    "customer_scores",
    "customer_id bigint, recency bigint, frequency bigint, monetary double, rfm_score string, "
    "segment string, previous_segment string",
)


class CustomerState:
    """Incremental scoring state: per-customer totals and the processed invoices and messages.

    Each load writes the totals last and reads only state from earlier loads, so an interrupted
    load has no effect until it is rerun.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._messages = AppendLog(warehouse, SEEN_MESSAGES)
        self._invoices = AppendLog(warehouse, SEEN_INVOICES)
        self._totals = KeyedTable(warehouse, CUSTOMER_TOTALS)

    def is_started(self) -> bool:
        """Return whether `start` has completed."""
        return self.warehouse.has(BASELINE_SEGMENTS)

    def start(self, sales: DataFrame) -> None:
        """Initialise the state and baseline segments from all sales to date. Can only run once."""
        if self.is_started():
            raise TillhouseError(
                "the customer state is already started; apply loads to it"
            )
        self._add(
            sales,
            create_local_dataframe(sales.sparkSession, [], SEEN_MESSAGES.schema),
            load=0,
        )
        segments = self._score(loads=1).selectExpr(
            "customer_id", "segment AS previous_segment"
        )
        self.warehouse.replace(BASELINE_SEGMENTS, segments)

    def apply(self, feed: DataFrame) -> int:
        """Deduplicate the feed against earlier loads, add the new sales, and return their count."""
        load = self._next_load()
        sales = cleaning.clean_transactions(feed)
        sales = sales.select(
            "message_id", "customer_id", "invoice", "invoicedate", "total_price"
        )
        duplicate_ids = filter_history_by_keys(
            self._messages.read(load), sales, "message_id"
        )
        new_sales = sales.distinct().join(duplicate_ids, "message_id", "left_anti")
        new_sales, metrics = checkpoint_with_metrics(new_sales, sales=count("*"))
        if metrics["sales"]:
            self._add(new_sales, new_sales.select("message_id"), load)
        log.info("customer state: %d new sales", metrics["sales"])
        return metrics["sales"]

    def rescore(self) -> None:
        """Overwrite `gold.customer_scores`. `previous_segment` is the baseline set by `start`."""
        scores = self._score(self._next_load())
        baseline = self.warehouse.read(BASELINE_SEGMENTS)
        self.warehouse.replace(
            CUSTOMER_SCORES, scores.join(baseline, "customer_id", "left")
        )

    def scores(self) -> DataFrame:
        """Read the scores written by `rescore`."""
        return self.warehouse.read(CUSTOMER_SCORES)

    def _score(self, loads: int) -> DataFrame:
        scores = rfm.score_customers(
            rfm.compute_measures_from_totals(self._totals.read(loads))
        )
        return scores.select(
            "customer_id", *rfm.MEASURE_COLUMNS, "rfm_score", "segment"
        )

    def _next_load(self) -> int:
        if not self.is_started():
            raise TableUnavailableError("the customer state has not been started")
        return self._totals.next_batch()

    def _add(self, sales: DataFrame, messages: DataFrame, load: int) -> None:
        join_keys = ["customer_id", "invoice"]
        history = self._invoices.read(load)
        seen_invoices = (
            filter_history_by_keys(history, sales, join_keys) if load else history
        )
        seen_invoices = seen_invoices.withColumn("counted", lit(True))
        invoices = rfm.compute_invoice_totals(sales).join(
            seen_invoices, join_keys, "left"
        )
        # Null out previously counted invoice numbers so they add to spend but not to frequency.
        invoices = checkpoint(
            invoices.withColumn("invoice", when(isnull("counted"), col("invoice")))
        )
        batch_totals, *_ = run_concurrently(
            sales.sparkSession,
            lambda: LookupTable(rfm.compute_customer_totals(invoices), "customer_id"),
            lambda: self._invoices.write(invoices.select(*join_keys).dropna(), load),
            lambda: self._messages.write(messages, load),
        )
        totals = (
            batch_totals.table.unionByName(self._totals.read(load, only=batch_totals))
            .groupBy("customer_id")
            .agg(F.max("last_purchase"), F.sum("frequency"), F.sum("spend"))
        )
        self._totals.upsert(totals.toDF(*batch_totals.table.columns), load)
