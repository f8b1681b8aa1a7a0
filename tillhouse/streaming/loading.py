"""Streams that append to the bronze and silver tables with exactly-once semantics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillhouse.jobs.bronze import UNREADABLE_FILES
from tillhouse.jobs.silver import partition_column, sale_month
from tillhouse.plans.workbooks import unreadable_files, workbook_lines
from tillhouse.schemas import LINE_SCHEMA, SALE_COLUMNS
from tillhouse.scratch import checkpoint, checkpoint_with_metrics, spilled
from tillhouse.session import run_concurrently, create_local_dataframe
from tillhouse.sources import workbooks
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import CLEANED_TRANSACTIONS, RAW_LINES, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.feed import FILES_PER_BATCH, new_sales, file_stream_options
from tillhouse.streaming.runner import (
    KEPT,
    READ,
    BatchReport,
    run_stream,
    get_stream_folder,
)


def ingest_workbooks(
    warehouse: Warehouse,
    source: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> list[BatchReport]:
    """Append the rows of each new `.xlsx` file in `source` to the bronze table.

    Extra sheet columns are stored in the `other_cells` map because a stream has a fixed schema.
    Each batch records its corrupt files in `bronze.unreadable_files`. Zero-byte files are never
    assigned to a task, so they are detected separately while the stream runs.
    """
    reader = warehouse.spark.readStream.format("binaryFile").schema(
        workbooks.FILE_SCHEMA
    )
    files = reader.load(
        source, **workbooks.FILE_OPTIONS, **file_stream_options(files_per_batch)
    )
    files = workbooks.select_file_columns(files).observe(READ, count("*"))
    record_empty = partial(_record_empty_workbooks, warehouse, source)
    reports = run_stream(
        warehouse, RAW_LINES.name, files, _store_workbooks, every, record_empty
    )
    if not warehouse.folder(RAW_LINES).exists():
        empty_df = create_local_dataframe(
            warehouse.spark, [], f"{LINE_SCHEMA}, workbook_id bigint"
        )
        warehouse.replace(RAW_LINES, empty_df)
    return reports


def clean_feed(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> list[BatchReport]:
    """Append the feed's deduplicated sales, with their `message_id`, to the silver table."""
    sales = new_sales(feed, *SALE_COLUMNS).observe(KEPT, count("*"))
    return run_stream(warehouse, CLEANED_TRANSACTIONS.name, sales, _store_sales, every)


def _record_empty_workbooks(warehouse: Warehouse, source: str) -> None:
    empty_files = workbooks.find_empty_workbooks(
        workbooks.read_workbook_files(warehouse.spark, source)
    )
    warehouse.recover(UNREADABLE_FILES)
    if warehouse.has(UNREADABLE_FILES):
        new_files = empty_files.join(
            warehouse.read(UNREADABLE_FILES), "file", "left_anti"
        )
        empty_files, metrics = checkpoint_with_metrics(new_files, files=count("*"))
        if not metrics["files"]:
            return
    warehouse.append(UNREADABLE_FILES, empty_files)


def _store_workbooks(warehouse: Warehouse, files: DataFrame, batch: int) -> None:
    staging, marker = _staging(warehouse, RAW_LINES, batch)
    with spilled(workbooks.parse_workbooks(checkpoint(files))) as rows:

        def append_lines() -> None:
            lines = workbook_lines(rows).withColumn(
                "workbook_id", workbooks.extract_workbook_id()
            )
            warehouse.append_once(
                RAW_LINES, lines.drop("file"), staging / "lines", marker
            )

        def append_unreadable_files() -> None:
            corrupt_files = unreadable_files(rows).hint("rebalance")
            warehouse.append_once(
                UNREADABLE_FILES, corrupt_files, staging / "unreadable", marker
            )

        run_concurrently(warehouse.spark, append_lines, append_unreadable_files)


def _store_sales(warehouse: Warehouse, sales: DataFrame, batch: int) -> None:
    staging, marker = _staging(warehouse, CLEANED_TRANSACTIONS, batch)
    if staging.has(marker):
        # Already staged, but the batch must still run to record its IDs in the state store.
        sales.write.format("noop").mode("append").save()
    if partition_by := partition_column(warehouse):
        sales = sales.withColumn(partition_by, sale_month())
    warehouse.append_once(CLEANED_TRANSACTIONS, sales, staging, marker, partition_by)


def _staging(warehouse: Warehouse, table: Table, batch: int) -> tuple[Folder, str]:
    """Return the stream's shared staging folder and this batch's idempotency marker name."""
    return get_stream_folder(warehouse, table.name) / "staged", f"_batch-{batch}"
