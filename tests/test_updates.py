"""Test that incremental jobs are idempotent and complete when rerun after a crash."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_rows
from tests.faults import crash_at, data_files
from tests.samples import (
    SAMPLE_LINES,
    REVISION_SCHEMA,
    Line,
    at,
    make_lines_df,
    make_message,
)
from tillhouse.jobs import (
    history,
    monthly_sales,
    silver,
    star_updates,
)
from tillhouse.jobs.incremental_scores import CustomerState
from tillhouse.plans import rfm
from tillhouse.plans.cleaning import clean_transactions
from tillhouse.schemas import FEED_SCHEMA, SALE_COLUMNS
from tillhouse.session import create_local_dataframe
from tillhouse.sources import tables
from tillhouse.sources.changelog import KeyedTable
from tillhouse.sources.files import Folder
from tillhouse.sources.warehouse import COMMIT_PLAN_FILE, Warehouse

INCREMENTAL_LINES = [
    Line("1013", "A1", "Mug", 1, at("2021-01-05 12:00"), 20.0, 101),
    Line("2001", "Z9", "Vase", 2, at("2021-03-02 09:00"), 7.0, 200, "Malta"),
    Line("2002", "0", "Bowl", 3, at("2020-02-15 09:00"), 11.0, 104),
    Line("2003", "Y8", None, 1, None, 3.0, 103),
]


@pytest.fixture
def sales(spark):
    return clean_transactions(make_lines_df(spark, SAMPLE_LINES))


@pytest.fixture
def feed(spark):
    messages = [
        make_message(message_id, line)
        for message_id, line in enumerate(INCREMENTAL_LINES)
    ]
    return create_local_dataframe(
        spark, [*messages, messages[1], make_message(9, Line(quantity=0))], FEED_SCHEMA
    )


def changed_partitions(
    files_before: dict[str, int], files_after: dict[str, int]
) -> set[str]:
    return {
        path.split("/")[0] for path, _ in files_before.items() ^ files_after.items()
    }


@pytest.mark.parametrize("by_month", [False, True])
def test_revisions_replace_insert_and_remove_invoices(spark, warehouse, by_month):
    redated_line = SAMPLE_LINES[0]._replace(
        invoicedate=at("2020-06-01"), customer_id=101
    )
    revisions = [
        make_message(9, SAMPLE_LINES[0]._replace(quantity=99), "2021-01-01"),
        make_message(1, SAMPLE_LINES[0]._replace(quantity=77), "2021-02-01"),
        *[make_message(2, redated_line, "2021-02-01")] * 2,
        make_message(3, SAMPLE_LINES[3]._replace(quantity=0)),
        make_message(4, Line("3000", invoicedate=None)),
        make_message(5, Line(None)),
    ]
    revisions = create_local_dataframe(spark, revisions, REVISION_SCHEMA)
    merged_lines = [
        redated_line,
        redated_line,
        Line("3000", invoicedate=None),
        *SAMPLE_LINES[1:3],
        *SAMPLE_LINES[4:],
    ]
    expected_df = clean_transactions(make_lines_df(spark, merged_lines))
    folder = warehouse.folder(tables.CLEANED_TRANSACTIONS)
    silver.build_silver(warehouse, make_lines_df(spark, SAMPLE_LINES), by_month)
    files_before = data_files(folder)

    report = silver.merge_revisions(warehouse, revisions)
    assert report == {"replaced": 1, "inserted": 1, "removed": 1}
    assert_same_rows(
        warehouse.read(tables.CLEANED_TRANSACTIONS).select(*SALE_COLUMNS), expected_df
    )
    if by_month:
        affected_partitions = {
            f"sale_month={month}" for month in (0, 202001, 202003, 202006)
        }
        assert (
            changed_partitions(files_before, data_files(folder)) == affected_partitions
        )

    with crash_at(Folder, "move", lambda _, name, *args: name == COMMIT_PLAN_FILE):
        silver.merge_revisions(warehouse, revisions)
    silver.merge_revisions(warehouse, revisions)
    assert_same_rows(
        warehouse.read(tables.CLEANED_TRANSACTIONS).select(*SALE_COLUMNS), expected_df
    )


def test_merge_writes_once_and_rewrites_only_affected_files(
    spark, warehouse, monkeypatch
):
    silver.build_silver(
        warehouse, make_lines_df(spark, SAMPLE_LINES).repartition(8, "invoice")
    )
    folder = warehouse.folder(tables.CLEANED_TRANSACTIONS)
    written_paths = []
    files_before = data_files(folder)
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        written_paths.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    revision = make_message(1, SAMPLE_LINES[0]._replace(quantity=7))
    silver.merge_revisions(
        warehouse, create_local_dataframe(spark, [revision], REVISION_SCHEMA)
    )
    assert len(written_paths) == 1
    assert (
        len(files_before.items() - data_files(folder).items()) == 1 < len(files_before)
    )


def test_product_upsert_assigns_one_id_per_product_after_crash(spark, warehouse, sales):
    existing_df = create_local_dataframe(
        spark, [(7, "B2", "Light"), (3, "X", "Gone")], tables.DIM_PRODUCT.schema
    )
    warehouse.replace(star_updates.PRODUCT_LIST, existing_df)
    with crash_at(Warehouse, "_apply_rewrite"):
        star_updates.upsert_product_list(warehouse, sales)
    star_updates.upsert_product_list(warehouse, sales)
    products = [(3, "X", "Gone"), (7, "B2", "Lamp"), (8, "10", "Mug"), (9, "2", "Pen")]
    stored_df = warehouse.read(star_updates.PRODUCT_LIST).drop("action")
    assert_same_rows(stored_df, [*products, (10, "A1", "Mug")])


def test_incremental_scores_match_full_rebuild(spark, warehouse, sales, feed):
    state = CustomerState(warehouse)
    state.start(sales)
    state.rescore()
    assert state.apply(feed.filter("message_id < 2")) == 2
    with crash_at(KeyedTable, "upsert"):
        state.apply(feed)
    for new_sales_count in (2, 0):
        assert state.apply(feed) == new_sales_count
        state.rescore()

    stored_df = state.scores()
    all_sales_df = clean_transactions(
        make_lines_df(spark, SAMPLE_LINES + INCREMENTAL_LINES)
    )
    rebuilt_df = rfm.score_customers(rfm.rfm_measures(all_sales_df))
    assert_same_rows(
        stored_df.drop("previous_segment"), rebuilt_df.select(*stored_df.columns[:-1])
    )
    previous_segments = dict(
        stored_df.select("customer_id", "previous_segment").collect()
    )
    assert (previous_segments[103], previous_segments[200]) == ("Lost", None)


def test_previous_segment_keeps_initial_value_across_loads(
    spark, warehouse, sales, feed
):
    state = CustomerState(warehouse)
    state.start(sales)
    expected = rfm.score_customers(rfm.rfm_measures(sales)).select(
        "customer_id", "segment"
    )
    expected = expected.collect()
    for load_filter in ("false", "quantity = 0", "message_id < 2", "true"):
        state.apply(feed.filter(load_filter))
        state.rescore()
        previous_segments_df = state.scores().select("customer_id", "previous_segment")
        assert_same_rows(previous_segments_df.dropna(), expected)


def test_only_affected_months_are_restated(warehouse, sales, feed):
    folder = warehouse.folder(monthly_sales.MONTHLY_SALES)
    monthly_sales.summarise_months(warehouse, sales)
    files_before = data_files(folder)
    with crash_at(Warehouse, "append"):
        monthly_sales.restate_months(warehouse, feed)
    affected_months = monthly_sales.restate_months(warehouse, feed)
    assert monthly_sales.restate_months(warehouse, feed) == []

    assert changed_partitions(files_before, data_files(folder)) == {
        f"period={month}" for month in affected_months
    }
    expected = [
        ("2020-02", 105.0, 138.0, 3, "restated"),
        ("2021-01", 210.0, 230.0, 2, "restated"),
        ("2021-03", 0.0, 14.0, 1, "new"),
    ]
    assert_same_rows(
        monthly_sales.read_months(warehouse).filter("status <> 'unchanged'"), expected
    )


def test_backfill_skips_completed_snapshots_and_recomputes_only_requested(
    warehouse, sales
):
    october = date(2020, 10, 31)
    with crash_at(Warehouse, "replace_partitions", lambda *args: october in args[-1]):
        history.backfill_snapshots(warehouse, sales, months_per_pass=4)
    written_dates = history.backfill_snapshots(warehouse, sales)
    assert (written_dates[0], len(written_dates)) == (october, 4)

    folder = warehouse.folder(history.RFM_HISTORY)
    files_before = data_files(folder)
    rows_before = history.read_snapshots(warehouse).collect()
    assert history.backfill_snapshots(warehouse, sales, redo=[october]) == [october]
    assert changed_partitions(files_before, data_files(folder)) == {
        f"snapshot_date={october}"
    }
    assert_same_rows(history.read_snapshots(warehouse), rows_before)
