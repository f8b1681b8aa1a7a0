"""Test that storage does not lose, duplicate or alter data, even after a crash."""

import csv
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.faults import crash_at
from tillhouse import scratch
from tillhouse.errors import TableUnavailableError, TillhouseError
from tillhouse.operators.joins import LookupTable
from tillhouse.plans.cleaning import clean_transactions
from tillhouse.session import create_local_dataframe
from tillhouse.sources.changelog import AppendLog, KeyedTable, get_covering_periods
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import CLEANED_TRANSACTIONS, Table
from tillhouse.sources.warehouse import Warehouse

NUMBERS_TABLE = Table("gold", "numbers", "id bigint")
LATEST_VALUES_TABLE = Table(
    "live", "latest_values", "key int, value int", keys=("key",)
)
# Dummy connection settings; this database does not exist.
DB_ENV_VARS = {
    "RFM_DB_HOST": "db.example",
    "RFM_DB_NAME": "sales",
    "RFM_DB_USER": "reader",
    "RFM_DB_PASSWORD": "made-up-password",
}


def test_recover_completes_interrupted_append(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, spark.range(5))
    with crash_at(Folder, "move", lambda _, name, *args: name.startswith("part-00002")):
        warehouse.append(NUMBERS_TABLE, spark.range(5, 20, 1, 4))
    warehouse.recover(NUMBERS_TABLE)
    warehouse.recover(NUMBERS_TABLE)
    assert_same_rows(warehouse.read(NUMBERS_TABLE), spark.range(20))


def test_interrupted_rewrite_makes_table_unavailable_until_recovered(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, spark.range(5))
    with crash_at(Warehouse, "_apply_rewrite"):
        warehouse.rewrite(
            NUMBERS_TABLE, warehouse.read(NUMBERS_TABLE).selectExpr("id + 5 AS id")
        )
    with pytest.raises(TableUnavailableError, match="cut short"):
        warehouse.read(NUMBERS_TABLE)
    warehouse.recover(NUMBERS_TABLE)
    assert_same_rows(warehouse.read(NUMBERS_TABLE), spark.range(5, 10))


def test_replace_discards_pending_changes(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, spark.range(5))
    with crash_at(Folder, "move"):
        warehouse.append(NUMBERS_TABLE, spark.range(5, 10))
    with crash_at(Warehouse, "_apply_rewrite"):
        warehouse.rewrite(NUMBERS_TABLE, spark.range(10, 15))
    warehouse.replace(NUMBERS_TABLE, spark.range(2))
    warehouse.recover(NUMBERS_TABLE)
    assert_same_rows(warehouse.read(NUMBERS_TABLE), spark.range(2))


def test_keyed_table_upserts_are_idempotent_across_compactions(spark, warehouse):
    table = KeyedTable(warehouse, LATEST_VALUES_TABLE, fan_in=2)
    expected = {}
    for batch_id in range(7):
        changes = {
            None if batch_id == 1 else batch_id % 3: batch_id,
            10 + batch_id: batch_id,
        }
        for _ in range(2):
            table.upsert(
                create_local_dataframe(
                    spark, changes.items(), LATEST_VALUES_TABLE.schema
                ),
                batch_id,
            )
        assert_same_rows(table.read(before=batch_id), expected.items())
        expected |= changes
    assert_same_rows(table.read(), expected.items())
    key_filter = LookupTable(create_local_dataframe(spark, [(0,)], "key int"), "key")
    assert table.read(only=key_filter).collect() == [(0, 6)]
    assert len(table.folder.names()) == 3
    with pytest.raises(TillhouseError, match="expects batch 7"):
        table.upsert(table.read(), 0)


def test_append_log_compacts_batches_and_pushes_down_period_filter(
    spark, warehouse, capsys
):
    table = Table("state", "events", "time timestamp_ntz", time="time")
    log = AppendLog(warehouse, table, fan_in=3)
    times = [datetime(2024, m, 5) for m in range(1, 11)]
    for batch_id, time in enumerate(times):
        log.write(
            create_local_dataframe(spark, [(time,)], table.schema),
            batch_id,
            note=batch_id,
        )
    assert len({file.rsplit("/", 2)[1] for file in log.read(10).inputFiles()}) == 2
    assert log.note(before=10) == 9
    assert_same_rows(log.read(10), zip(times))

    filtered_df = log.read(
        10,
        during=get_covering_periods([date(2024, 3, 6), date(2024, 10, 5)], before=30),
    )
    assert_same_rows(filtered_df, zip([times[1], times[2], times[8], times[9]]))
    filtered_df.explain("formatted")
    assert "GreaterThanOrEqual(day,2024-02-05)" in capsys.readouterr().out


def test_job_scratch_deletes_temp_files_on_exit(spark):
    with scratch.job_scratch(spark):
        (file,) = scratch.materialize_to_parquet(spark.range(0, 5, 1, 1)).inputFiles()
        assert Folder(spark, file).exists()
    assert not Folder(spark, file).exists()


def test_schema_is_read_from_metadata_and_evolves_on_append(spark, warehouse):
    table = Table("bronze", "open_schema")
    warehouse.replace(table, spark.range(1))
    warehouse.append(table, spark.range(1, 2).selectExpr("'x' AS added", "id"))
    assert_same_rows(warehouse.read(table), [(0, None), (1, "x")])
    # This deliberately corrupt file would break schema inference from Parquet footers.
    Path(warehouse.folder(table).path, "damaged.parquet").write_text("no footer")
    assert warehouse.read(table).columns == ["id", "added"]
