"""Test the full refresh against hand-calculated results, including recovery from failures."""

from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.faults import crash_at, data_files
from tests.samples import write_sample_workbook
from tillhouse.errors import TillhouseError
from tillhouse.jobs import refresh, silver
from tillhouse.plans.cleaning import clean_transactions
from tillhouse.queries.common import RUN_DATE
from tillhouse.sources import tables
from tillhouse.sources.warehouse import Warehouse

EXPECTED_SCORES = [
    (1, 101, 12, 1, 3, 500.0, 5, 5, 5, "555", "Champions"),
    (2, 102, 12, 1, 1, 10.0, 5, 1, 1, "511", "Recent"),
    (3, 103, 12, 340, 1, 5.0, 1, 1, 1, "111", "Lost"),
    (4, 104, 12, 97, 1, 30.0, 3, 2, 2, "322", "Others"),
    (5, 105, 12, 36, 1, 40.0, 4, 3, 3, "433", "Loyal"),
    (6, 106, 12, 279, 2, 150.0, 2, 4, 4, "244", "At Risk"),
    (7, 107, 12, 311, 2, 300.0, 1, 5, 5, "155", "At Risk"),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_sample_workbook(tmp_path_factory.mktemp("ledger") / "in")


@pytest.fixture(scope="module")
def built(spark, source, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    refresh.refresh(warehouse, source, RUN_DATE)
    return warehouse


def test_refresh_builds_expected_tables(built):
    assert [built.read(table).count() for table in tables.CORE_TABLES] == [
        17,
        12,
        7,
        4,
        12,
        12,
        7,
    ]
    assert_same_rows(built.read(tables.FACT_RFM_CUSTOMER), EXPECTED_SCORES)
    expected_products = [
        (1, "10", "Mug"),
        (2, "2", "Pen"),
        (3, "A1", "Mug"),
        (4, "B2", "Lamp"),
    ]
    assert_same_rows(built.read(tables.DIM_PRODUCT), expected_products)
    order_lines = built.read(tables.FACT_ORDER_LINE).collect()
    assert sorted(line.order_line_id for line in order_lines) == list(range(1, 13))
    product_id_by_invoice = {line.invoice_no: line.product_id for line in order_lines}
    assert (product_id_by_invoice["1008"], product_id_by_invoice["1011"]) == (None, 4)


@pytest.mark.parametrize(
    "failing",
    [tables.CLEANED_TRANSACTIONS, tables.DIM_PRODUCT, tables.FACT_RFM_CUSTOMER],
    ids=str,
)
def test_resumed_refresh_matches_uninterrupted_run(warehouse, source, built, failing):
    with crash_at(Warehouse, "replace", lambda _, table, *args: table == failing):
        refresh.refresh(warehouse, source, RUN_DATE)
    assert list(Path(warehouse.root.path).glob(f"_runs/*/{failing.layer}.failed-*"))
    failed_layer_index = tables.LAYERS.index(failing.layer)
    upstream_folders = [
        warehouse.root / layer for layer in tables.LAYERS[:failed_layer_index]
    ]
    files_before = list(map(data_files, upstream_folders))

    restarted = Warehouse(warehouse.spark.newSession(), warehouse.root.path)
    report = refresh.resume(restarted)
    assert report["silver"] == {"read": 17, "kept": 12, "removed": 5}
    assert list(map(data_files, upstream_folders)) == files_before
    for table in tables.CORE_TABLES:
        assert_same_rows(
            *(w.read(table).drop("order_line_id") for w in (restarted, built))
        )

    files_after_resume = data_files(warehouse.root)
    assert refresh.resume(restarted) == report
    assert data_files(warehouse.root) == files_after_resume


def test_resume_requires_previous_run(warehouse):
    with pytest.raises(TillhouseError, match="no refresh to resume"):
        refresh.resume(warehouse)
