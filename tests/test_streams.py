"""Test streaming jobs across restarts and crashes with late, duplicate and out-of-order data."""

import os
import time
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import count

import pytest

from tests.compare import assert_same_rows
from tests.faults import crash_at, data_files
from tests.samples import (
    HEADERS,
    SAMPLE_LINES,
    Line,
    at,
    make_lines_df,
    make_message,
    make_workbook,
    write_rows,
)
from tillhouse.jobs import bronze, silver
from tillhouse.schemas import FEED_SCHEMA, LINE_COLUMNS
from tillhouse.session import create_local_dataframe
from tillhouse.sources.changelog import KeyedTable
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import CLEANED_TRANSACTIONS, RAW_LINES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import lapses, loading, returns, runner, totals, winback
from tillhouse.streaming.feed import read_feed, replay_feed


def day(offset: float):
    return at("2024-01-01") + timedelta(days=offset)


@pytest.fixture
def deliver(spark, warehouse, tmp_path, configure) -> Callable:
    """Return a helper that writes any lines (by message ID) to a new feed file, then runs a job."""
    configure("spark.sql.shuffle.partitions", 2)
    file_ids = count()

    def run_job(job: Callable, lines: dict[int, Line] | None = None):
        if lines:
            messages = [
                make_message(message_id, line, "2024-01-05")
                for message_id, line in lines.items()
            ]
            write_rows(
                tmp_path / "feed" / f"{next(file_ids)}.parquet", messages, FEED_SCHEMA
            )
        return job(
            warehouse, read_feed(spark, str(tmp_path / "feed"), files_per_batch=1)
        )

    return run_job


@pytest.mark.parametrize("by_month", [False, True])
def test_sales_are_appended_to_silver_exactly_once(spark, warehouse, deliver, by_month):
    silver.build_silver(warehouse, make_lines_df(spark, [Line()]), by_month)
    reports = deliver(loading.clean_feed, {1: Line(), 2: Line(), 3: Line(quantity=0)})
    assert reports == [{"batch": 0, "read": 3, "kept": 2, "removed": 1}]
    with crash_at(Warehouse, "_move_in"):
        deliver(loading.clean_feed, {1: Line(), 4: Line(invoicedate=None)})
    deliver(loading.clean_feed, {4: Line(invoicedate=None), 5: Line()})
    stored_df = warehouse.read(CLEANED_TRANSACTIONS).select("message_id")
    assert_same_rows(stored_df, zip([None, 1, 2, 4, 5]))
    stored_reports = runner.read_reports(warehouse, CLEANED_TRANSACTIONS.name)
    assert_same_rows(stored_reports, [(0, 3, 2, 1), (1, 2, 1, 1), (2, 2, 1, 1)])


def test_workbooks_are_ingested_once_regardless_of_file_age(spark, warehouse, tmp_path):
    source_dir = tmp_path / "in"
    source_dir.mkdir()
    loading.ingest_workbooks(warehouse, str(source_dir))
    assert warehouse.read(RAW_LINES).isEmpty()

    content = make_workbook({"Sheet": [HEADERS, *SAMPLE_LINES]})
    # Two files are deliberately corrupt: one truncated and one empty.
    for name, data in {
        "a.xlsx": content,
        "cut.xlsx": content[:99],
        "empty.xlsx": b"",
    }.items():
        (source_dir / name).write_bytes(data)
    with crash_at(
        Warehouse, "_move_in", lambda _, table, staged: table == bronze.UNREADABLE_FILES
    ):
        loading.ingest_workbooks(warehouse, str(source_dir), files_per_batch=1)
    loading.ingest_workbooks(warehouse, str(source_dir), files_per_batch=1)
    (source_dir / "old.xlsx").write_bytes(content)
    os.utime(source_dir / "old.xlsx", (1, 1))
    loading.ingest_workbooks(warehouse, str(source_dir))

    stored_df = warehouse.read(RAW_LINES).select(*LINE_COLUMNS)
    assert_same_rows(stored_df, make_lines_df(spark, SAMPLE_LINES * 2))
    unreadable_df = warehouse.read(bronze.UNREADABLE_FILES).select("file")
    assert_same_rows(unreadable_df, zip(["cut.xlsx", "empty.xlsx"]))


def test_empty_file_is_reported_unreadable_while_stream_is_active(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "in"
    unreadable_folder = warehouse.folder(bronze.UNREADABLE_FILES)
    source_dir.mkdir()
    (source_dir / "empty.xlsx").touch()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            loading.ingest_workbooks, warehouse, str(source_dir), every="1 second"
        )
        deadline = time.monotonic() + 120
        while (
            not (data_files(unreadable_folder) or future.done())
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        reported_while_active = (
            bool(data_files(unreadable_folder)) and not future.done()
        )
        for query in spark.streams.active:
            query.stop()
    future.result()
    assert reported_while_active
    assert warehouse.read(bronze.UNREADABLE_FILES).select("file").collect() == [
        ("empty.xlsx",)
    ]


def test_replay_delivers_some_duplicates_in_later_batch(spark, warehouse):
    messages = [make_message(i // 2, Line()) for i in range(200)]
    batches_by_message = defaultdict(list)

    def record_batch(_, batch_df, batch_id: int) -> None:
        for row in batch_df.collect():
            batches_by_message[row.message_id].append(batch_id)

    feed = replay_feed(create_local_dataframe(spark, messages, FEED_SCHEMA))
    runner.run_stream(warehouse, "notes", feed, record_batch)
    assert {len(batch_ids) for batch_ids in batches_by_message.values()} == {2}
    assert sum(first != second for first, second in batches_by_message.values()) > 5


def test_customer_measures_count_invoice_once_across_batches(warehouse, deliver):
    job = totals.keep_customer_measures
    first_line = Line("A", invoicedate=day(3), country="Spain")
    deliver(
        job,
        {1: first_line, 2: Line(None, invoicedate=None, customer_id=2, country=None)},
    )
    with crash_at(Folder, "write_note"):
        deliver(job, {1: first_line, 3: Line("A", invoicedate=day(1))})
    reports = deliver(job, {4: Line("B", invoicedate=day(2), country=None)})
    assert reports == [{"batch": 1, "read": 2}, {"batch": 2, "read": 1}]
    expected = [(1, day(3), 2, 3.0, "France"), (2, None, 0, 1.0, None)]
    assert_same_rows(KeyedTable(warehouse, totals.CUSTOMER_MEASURES).read(), expected)


def test_batch_without_new_sales_is_noop(warehouse, deliver):
    deliver(
        lapses.keep_lapse_alerts,
        {1: Line(invoicedate=day(0)), 2: Line(invoicedate=day(40))},
    )
    deliver(lapses.keep_lapse_alerts, {3: Line(customer_id=None)})
    deliver(lapses.keep_lapse_alerts, {1: Line(invoicedate=day(0))})
    assert lapses.read_lapse_alerts(warehouse).collect() == [
        (1, day(0), day(30), day(40))
    ]
    assert deliver(loading.clean_feed)[1] == {
        "batch": 1,
        "read": 1,
        "kept": 0,
        "removed": 1,
    }


def test_late_sale_updates_past_daily_totals(warehouse, deliver):
    job = totals.keep_daily_country_sales
    deliver(
        job,
        {1: Line("A", invoicedate=day(0), country=None), 2: Line(invoicedate=day(4.5))},
    )
    with crash_at(KeyedTable, "upsert"):
        deliver(job, {3: Line("A", invoicedate=day(0.5), country=None)})
    deliver(job, {2: Line(invoicedate=day(4.5))})
    expected = [
        (day(0).date(), None, 2, 2, 1, 2.0),
        (day(4).date(), "France", 1, 0, 1, 1.0),
    ]
    assert_same_rows(KeyedTable(warehouse, totals.DAILY_COUNTRY_SALES).read(), expected)


def test_winback_alert_updates_to_earliest_reactivation(spark, warehouse, deliver):
    scores = [(1, "Lost", day(0)), (2, "Loyal", day(0)), (3, "At Risk", day(5))]
    winback.store_watch_list(
        warehouse, create_local_dataframe(spark, scores, winback.WATCH_LIST.schema)
    )
    job = winback.keep_winback_alerts
    deliver(job, {n: Line(invoicedate=day(5), customer_id=n) for n in (1, 2, 3)})
    assert winback.read_winback_alerts(warehouse).collect() == [
        (1, "Lost", day(5), 5, 1.0)
    ]
    with crash_at(Folder, "write_note"):
        deliver(job, {1: Line(invoicedate=day(5)), 4: Line(invoicedate=day(2.5))})
    deliver(job)
    assert winback.read_winback_alerts(warehouse).collect() == [
        (1, "Lost", day(2.5), 2, 2.0)
    ]


def test_lapse_alert_is_raised_on_inactivity_and_retracted_by_late_sale(
    warehouse, deliver
):
    def send_and_get_alerts(message_id: int, customer_id: int, sale_day: float) -> list:
        line = Line(invoicedate=day(sale_day), customer_id=customer_id)
        deliver(lapses.keep_lapse_alerts, {message_id: line})
        return lapses.read_lapse_alerts(warehouse).collect()

    assert send_and_get_alerts(1, customer_id=1, sale_day=0) == []
    assert send_and_get_alerts(2, customer_id=2, sale_day=30) == []
    with crash_at(
        KeyedTable, "upsert", lambda table, *args: "lapse_alerts" in table.folder.path
    ):
        send_and_get_alerts(3, customer_id=2, sale_day=31)
    assert send_and_get_alerts(3, customer_id=2, sale_day=31) == [
        (1, day(0), day(30), None)
    ]
    assert send_and_get_alerts(4, customer_id=1, sale_day=60) == [
        (1, day(0), day(30), day(60))
    ]
    assert send_and_get_alerts(5, customer_id=1, sale_day=30) == []


def test_return_is_rematched_when_better_matching_sale_arrives(warehouse, deliver):
    def send_and_get_match(lines: dict[int, Line]) -> tuple:
        deliver(returns.keep_return_matches, lines)
        (match,) = KeyedTable(warehouse, returns.RETURN_MATCHES).read().collect()
        return match.sale_id, match.sold_at

    return_line = Line("C1", quantity=-1, invoicedate=day(40))
    sales_outside_window = {
        2: Line(invoicedate=day(9.9)),
        3: Line(invoicedate=day(40.1)),
    }
    assert send_and_get_match({1: return_line} | sales_outside_window) == (None, None)
    assert send_and_get_match({9: Line(invoicedate=day(10))}) == (9, day(10))
    with crash_at(KeyedTable, "upsert"):
        send_and_get_match({8: Line(invoicedate=day(40)), 1: return_line})
    assert send_and_get_match({}) == (8, day(40))
    assert send_and_get_match(
        {7: Line(invoicedate=day(40)), 6: Line(invoicedate=day(39))}
    ) == (7, day(40))
