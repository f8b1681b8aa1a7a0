"""Test workbook ingestion into the bronze layer. The corrupt files are synthetic test data."""

from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.samples import (
    HEADERS,
    SAMPLE_LINES,
    SHEET_SCHEMA,
    Line,
    at,
    make_lines_df,
    make_workbook,
)
from tillhouse.errors import ConfigurationError
from tillhouse.jobs import bronze, silver
from tillhouse.plans.products import assign_abc_classes
from tillhouse.queries import quality, streams
from tillhouse.schemas import LINE_COLUMNS
from tillhouse.session import create_local_dataframe
from tillhouse.sources.tables import CLEANED_TRANSACTIONS, RAW_LINES
from tillhouse.sources.workbooks import parse_workbooks

TWO_SHEETS = {
    "First": [HEADERS, *SAMPLE_LINES[:8]],
    "Second": [HEADERS, *SAMPLE_LINES[8:]],
}
CORRUPT_FILES = {
    "empty.xlsx": b"",
    "100% + é.xlsx": b"",
    "text.xlsx": b"no workbook at all",
    "cut off.xlsx": make_workbook(TWO_SHEETS)[:-40],
    "lost sheet.xlsx": make_workbook(TWO_SHEETS, damage={"xl/sheets/1.xml": None}),
    "broken sheet.xlsx": make_workbook(
        TWO_SHEETS, damage={"xl/sheets/1.xml": "<worksheet><row"}
    ),
}


def unpack_files(spark, files: dict[str, bytes], **options):
    rows = [(name, len(content), content) for name, content in files.items()]
    files_df = create_local_dataframe(
        spark, rows, "file string, length bigint, content binary"
    )
    return parse_workbooks(files_df, **options)


def write_files(path: Path, files: dict[str, bytes]) -> str:
    path.mkdir()
    for name, content in files.items():
        (path / name).write_bytes(content)
    return str(path)


def test_corrupt_files_are_reported_and_produce_no_rows(warehouse, tmp_path):
    files = {
        "a (copy).xlsx": make_workbook(TWO_SHEETS),
        "b.XLSX": make_workbook(TWO_SHEETS),
        "c.txt": b"x",
    }
    report = bronze.ingest_workbooks(
        warehouse, write_files(tmp_path / "in", files | CORRUPT_FILES)
    )
    assert report == {
        "raw_lines": 2 * len(SAMPLE_LINES),
        "unreadable_files": len(CORRUPT_FILES),
    }
    assert {
        row.file for row in warehouse.read(bronze.UNREADABLE_FILES).collect()
    } == set(CORRUPT_FILES)


def test_extra_columns_propagate_to_silver_and_are_dropped_on_next_load(
    warehouse, tmp_path
):
    sheet = [
        [*HEADERS, "Packing No.", "Total Price", "Stock Code"],
        [*Line(), 7, "printed", "x"],
    ]
    source_dir = write_files(
        tmp_path / "a", {"a.xlsx": make_workbook({"Sheet": sheet})}
    )
    with pytest.raises(ConfigurationError, match="total_price"):
        bronze.ingest_workbooks(warehouse, source_dir, further_columns=["total_price"])
    bronze.ingest_workbooks(
        warehouse, source_dir, further_columns=["packing_no.", "stock_code"]
    )
    silver.build_silver(warehouse)
    sale = warehouse.read(CLEANED_TRANSACTIONS).first()
    assert (sale["packing_no."], sale.total_price) == ("7", 1.0)
    assert sale.other_cells == {
        "packing_no.": "7",
        "total_price": "printed",
        "stock_code": "x",
    }
    assert (
        assign_abc_classes(warehouse.read(CLEANED_TRANSACTIONS)).first().stock_code
        == "A1"
    )

    bronze.ingest_workbooks(
        warehouse, write_files(tmp_path / "b", {"b.xlsx": make_workbook(TWO_SHEETS)})
    )
    stored_df = warehouse.read(RAW_LINES)
    assert stored_df.columns == [*LINE_COLUMNS, "other_cells"]
    assert_same_rows(
        stored_df.drop("other_cells"), make_lines_df(warehouse.spark, SAMPLE_LINES)
    )


@pytest.mark.parametrize("count", [5, 150])
def test_extra_columns_are_stored_in_map_regardless_of_count(
    warehouse, tmp_path, count
):
    extra_cells = {f"note_{i}": f"cell {i}" for i in range(count)}
    sheet = [[*HEADERS, *extra_cells], [*Line(), *extra_cells.values()]]
    source_dir = write_files(
        tmp_path / "a", {"a.xlsx": make_workbook({"Sheet": sheet})}
    )
    bronze.ingest_workbooks(warehouse, source_dir)
    assert warehouse.read(RAW_LINES).collect() == [(*Line(), extra_cells)]


def test_malformed_sheet_rows_are_quarantined_with_raw_values(spark, warehouse):
    rows = [
        (1, 1, ["Price", "Quantity"]),
        (1, 2, [" 3.75 ", "12.0"]),
        (1, 3, ["3,50", "12"]),
    ]
    bronze.load_sheet_rows(warehouse, create_local_dataframe(spark, rows, SHEET_SCHEMA))
    (valid_row,) = warehouse.read(bronze.TYPED_SHEET_ROWS).collect()
    (invalid_row,) = warehouse.read(bronze.QUARANTINED_SHEET_ROWS).collect()
    assert (valid_row.price, valid_row.quantity) == (3.75, 12)
    assert (invalid_row.price, invalid_row.bad_columns, invalid_row.original.price) == (
        None,
        "price",
        "3,50",
    )
