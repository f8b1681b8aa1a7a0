"""Bronze layer: ingest source workbooks and sheets into raw invoice line tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_element_at

from tillhouse.errors import ConfigurationError
from tillhouse.plans import sheets, workbooks
from tillhouse.plans.workbooks import OTHER_CELLS
from tillhouse.schemas import SALE_COLUMNS
from tillhouse.scratch import spilled
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import RAW_LINES, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.workbooks import (
    find_empty_workbooks,
    read_workbook_files,
    parse_workbooks,
)

log = logging.getLogger(__name__)

UNREADABLE_FILES = Table("bronze", "unreadable_files", "file string, error string")
TYPED_SHEET_ROWS = Table("bronze", "typed_sheet_rows")
QUARANTINED_SHEET_ROWS = Table("bronze", "quarantined_sheet_rows")

# Column names reserved for downstream stages.
RESERVED_NAMES = (
    *SALE_COLUMNS,
    "reason",
    "sale_month",
    "workbook_id",
    "message_id",
    OTHER_CELLS,
)


def ingest_workbooks(
    warehouse: Warehouse, source_dir: str, further_columns: Sequence[str] = ()
) -> dict[str, int]:
    """Overwrite the bronze table with the rows of all `.xlsx` files in `source_dir`.

    Cells outside the standard columns are stored in the `other_cells` map, keyed by normalised
    header. Keys listed in `further_columns` are also promoted to string columns. Corrupt or
    incomplete workbooks are recorded in `bronze.unreadable_files`.
    """
    spark = warehouse.spark
    if not Folder(spark, source_dir).exists():
        raise ConfigurationError(f"there is no folder of workbooks at {source_dir}")
    if reserved := [
        name for name in further_columns if name in RESERVED_NAMES or name[:1] == "_"
    ]:
        raise ConfigurationError(
            f"these names can't become columns: {', '.join(reserved)}"
        )
    promoted_columns = {
        name: try_element_at(OTHER_CELLS, lit(name)) for name in further_columns
    }
    warehouse.create_layers()
    files = read_workbook_files(spark, source_dir)
    with spilled(parse_workbooks(files)) as rows:

        def write_raw_lines() -> int:
            lines = workbooks.workbook_lines(rows).drop("file")
            return warehouse.replace(RAW_LINES, lines.withColumns(promoted_columns))

        def write_unreadable_files() -> int:
            file_errors = workbooks.unreadable_files(rows).union(
                find_empty_workbooks(files)
            )
            return warehouse.replace(UNREADABLE_FILES, file_errors.hint("rebalance"))

        line_count, unreadable_count = run_concurrently(
            spark, write_raw_lines, write_unreadable_files
        )
    if unreadable_count:
        log.warning(
            "%d files could not be read; see %s", unreadable_count, UNREADABLE_FILES
        )
    return {RAW_LINES.name: line_count, UNREADABLE_FILES.name: unreadable_count}


def load_sheet_rows(warehouse: Warehouse, rows: DataFrame) -> dict[str, int]:
    """Union and cast sheets of text cells, quarantining malformed rows with their original text."""
    with spilled(sheets.cast_sheet_rows(sheets.union_sheets(rows))) as typed_rows:
        valid_rows = typed_rows.filter("bad_columns IS NULL").drop(
            "bad_columns", "original"
        )
        malformed_rows = typed_rows.filter("bad_columns IS NOT NULL")
        valid_count, quarantined_count = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(TYPED_SHEET_ROWS, valid_rows),
            lambda: warehouse.replace(QUARANTINED_SHEET_ROWS, malformed_rows),
        )
    return {
        TYPED_SHEET_ROWS.name: valid_count,
        QUARANTINED_SHEET_ROWS.name: quarantined_count,
    }
