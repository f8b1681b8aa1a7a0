"""Silver stage: clean raw lines into a table of valid sales and merge invoice revisions."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    month,
    struct,
    year,
)

from tillhouse.functions.dates import calendar_date
from tillhouse.operators.joins import LookupTable
from tillhouse.plans import cleaning
from tillhouse.schemas import LINE_COLUMNS, SALE_COLUMNS, require_columns
from tillhouse.scratch import checkpoint
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import CLEANED_TRANSACTIONS, RAW_LINES, Table
from tillhouse.sources.warehouse import Warehouse, source_file_filter, source_file

log = logging.getLogger(__name__)

REJECTED_LINES = Table("silver", "rejected_lines")
SALE_MONTH = "sale_month"


def sale_month() -> Column:
    """Return a sale's monthly partition value as YYYYMM, or 0 if it has no date."""
    sale_date = calendar_date()
    return coalesce(year(sale_date) * 100 + month(sale_date), lit(0))


def build_silver(
    warehouse: Warehouse, lines: DataFrame | None = None, by_month: bool = False
) -> dict[str, int]:
    """Overwrite the silver table with the valid sales in `lines` (default: the bronze table).

    Partitioning with `by_month` adds a shuffle on write but keeps an invoice's lines in few files.
    """
    lines = warehouse.read(RAW_LINES) if lines is None else lines
    sales = cleaning.clean_transactions(lines)
    if by_month:
        sales = sales.withColumn(SALE_MONTH, sale_month())
    input_count, valid_count = run_concurrently(
        warehouse.spark,
        lines.count,
        lambda: warehouse.replace(
            CLEANED_TRANSACTIONS, sales, SALE_MONTH if by_month else None
        ),
    )
    report = {
        "read": input_count,
        "kept": valid_count,
        "removed": input_count - valid_count,
    }
    log.info("cleaning: %s", report)
    return report


def quarantine_rejects(
    warehouse: Warehouse, lines: DataFrame | None = None
) -> dict[str, int]:
    """Overwrite `silver.rejected_lines` with the invalid lines and their rejection reasons."""
    lines = warehouse.read(RAW_LINES) if lines is None else lines
    return {
        REJECTED_LINES.name: warehouse.replace(
            REJECTED_LINES, cleaning.rejected_lines(lines)
        )
    }


def merge_revisions(warehouse: Warehouse, revisions: DataFrame) -> dict[str, int]:
    """Replace each revised invoice's silver rows with the valid lines of its latest revision.

    Only files containing a revised invoice are rewritten. Returns the number of invoices
    replaced, inserted and removed.
    """
    require_columns(
        revisions, ("revision_id", "revised_at", *LINE_COLUMNS), "the revisions"
    )
    warehouse.recover(CLEANED_TRANSACTIONS)
    silver = warehouse.read(CLEANED_TRANSACTIONS)

    revisions = revisions.filter("invoice IS NOT NULL")
    version = struct("revised_at", "revision_id")
    revised_invoices = LookupTable(
        revisions.groupBy("invoice").agg(F.max(version).alias("latest")), "invoice"
    )
    latest_revisions = revised_invoices.join(revisions).filter(version == col("latest"))
    incoming = checkpoint(
        cleaning.clean_transactions(latest_revisions).select(*SALE_COLUMNS)
    )
    superseded = revised_invoices.join(
        silver.select("invoice", source_file()), "left_semi"
    )
    report, files = _compute_merge_impact(superseded, incoming)

    if any(report.values()):
        partition_col = partition_column(warehouse)
        if partition_col:
            incoming = incoming.withColumn(partition_col, sale_month()).hint(
                "rebalance", partition_col
            )
        unchanged = revised_invoices.join(
            silver.filter(source_file_filter(files)), "left_anti"
        )
        merged = unchanged.unionByName(incoming, allowMissingColumns=True)
        warehouse.swap(CLEANED_TRANSACTIONS, files, merged, partition_col)
    log.info("revised invoices: %s", report)
    return report


def partition_column(warehouse: Warehouse) -> str | None:
    """Return the silver table's partition column, or None if it is unpartitioned."""
    return SALE_MONTH if SALE_MONTH in warehouse.columns(CLEANED_TRANSACTIONS) else None


def _compute_merge_impact(
    superseded: DataFrame, incoming: DataFrame
) -> tuple[dict[str, int], list[str]]:
    """Return the invoice count per merge action and the files that need rewriting."""
    incoming_keys = incoming.select("invoice", lit(None))
    affected = checkpoint(
        superseded.toDF("invoice", "file").union(incoming_keys).distinct()
    )
    in_target, in_source = col("had"), col("has")
    counts = (
        affected.groupBy("invoice")
        .agg(
            bool_or(isnotnull("file")).alias("had"),
            bool_or(isnull("file")).alias("has"),
        )
        .agg(
            count_if(in_target & in_source).alias("replaced"),
            count_if(~in_target).alias("inserted"),
            count_if(~in_source).alias("removed"),
        )
    )
    files = [row.file for row in affected.select("file").dropna().distinct().collect()]
    return counts.first().asDict(), files
