"""Run a streaming query into the warehouse, with its checkpoint stored alongside its tables."""

import logging
import math
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from tillhouse.scratch import is_single_process
from tillhouse.sources.files import Folder
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Late data is never dropped, so there is no watermark to evict state. Keep it on disk in RocksDB.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
READ, KEPT = "read", "kept"
REPORT_INTERVAL_SECONDS = 5

BatchReport = dict[str, int]


def get_stream_folder(warehouse: Warehouse, stream_name: str) -> Folder:
    """Return the folder that holds a stream's offsets, state, staged batch and reports."""
    return warehouse.root / "_streams" / stream_name


def run_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[Warehouse, DataFrame, int], None],
    every: str | None = None,
    periodic_task: Callable[[], None] = lambda: None,
) -> list[BatchReport]:
    """Pass each micro-batch's new or updated rows to `write_batch`, resuming from the checkpoint.

    By default, stops after processing the available files. If `every` is a trigger interval such
    as '1 minute', polls for new files until stopped. A batch may be replayed after a crash, so
    `write_batch` must be idempotent. `periodic_task` runs at the same interval, whether or not a
    batch arrives, and once after the query finishes.

    Persists the row counts of every batch and returns those from this run.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            Warehouse(batch_df.sparkSession, warehouse.root.path), batch_df, batch_id
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _temporary_conf_defaults(
        warehouse.spark, _get_state_store_settings(warehouse.spark)
    ):
        query = writer.start(
            checkpointLocation=(
                get_stream_folder(warehouse, stream_name) / "progress"
            ).path
        )
    reports: list[BatchReport] = []
    interval_seconds = (
        _interval_to_seconds(warehouse.spark, every) if every else math.inf
    )
    try:
        next_task_time = time.monotonic() + interval_seconds
        while not query.awaitTermination(REPORT_INTERVAL_SECONDS):
            _record_reports(query, _get_reports_folder(warehouse, stream_name), reports)
            if time.monotonic() >= next_task_time:
                periodic_task()
                next_task_time = time.monotonic() + interval_seconds
    finally:
        query.stop()
        _record_reports(query, _get_reports_folder(warehouse, stream_name), reports)
    periodic_task()
    return reports


def read_reports(warehouse: Warehouse, stream_name: str) -> DataFrame:
    """Read the row counts of a stream's completed batches across all runs."""
    folder = _get_reports_folder(warehouse, stream_name)
    folder.create()
    schema = f"batch bigint, {READ} bigint, {KEPT} bigint, removed bigint"
    return warehouse.spark.read.json(folder.path, schema, multiLine=True)


def _get_reports_folder(warehouse: Warehouse, stream_name: str) -> Folder:
    return get_stream_folder(warehouse, stream_name) / "reports"


def _record_reports(
    query: StreamingQuery, folder: Folder, reports: list[BatchReport]
) -> None:
    for report in _iter_batch_reports(query):
        if not reports or report["batch"] > reports[-1]["batch"]:
            log.info("%s: %s", folder.path, report)
            reports.append(report)
            if not folder.has(filename := f"{report['batch']}.json"):
                folder.write_note(filename, report)


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    epoch_plus_interval = timestamp_seconds(lit(0)) + lit(interval).cast("interval")
    return spark.range(1).select(epoch_plus_interval.cast("double")).first()[0]


def _iter_batch_reports(query: StreamingQuery) -> Iterator[BatchReport]:
    """Yield the observed metrics of each recent batch: `READ` and, if present, `KEPT`.

    Spark's built-in input count measures rows scanned, so it doubles when a stream has two branches.
    """
    for progress in query.recentProgress:
        counts = {name: row[0] for name, row in progress.observedMetrics.items()}
        if KEPT in counts:
            counts["removed"] = counts[READ] - counts[KEPT]
        if counts:
            yield {"batch": progress.batchId, **counts}


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    if not is_single_process(spark):
        return STATE_STORE_SETTINGS
    # Each shuffle partition has its own state store; Spark's default of 200 overloads one machine.
    cores = str(spark.sparkContext.defaultParallelism)
    return STATE_STORE_SETTINGS | {"spark.sql.shuffle.partitions": cores}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
