"""Log-structured tables on plain Parquet for small incremental writes.

Batch IDs are consecutive and start at 0. Each batch writes a single folder based on the preceding
state, so retrying a batch after a crash is idempotent.

Folders (runs) use tiered compaction: every `fan_in`-th batch merges the runs written since the
last compaction into one run at the next level, and higher levels are compacted the same way.
Read and write amplification both grow only logarithmically with the number of batches.
"""

import operator
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tillhouse.errors import TillhouseError
from tillhouse.functions.dates import calendar_date
from tillhouse.operators.joins import LookupTable
from tillhouse.session import create_local_dataframe
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse, write_parquet

BATCH_METADATA_FILE = "_batch.json"

Period = tuple[date, date]


class AppendLog:
    """An append-only table, for data such as the IDs of processed messages.

    If the table defines a `time` column, rows are stored in date order so that date range
    filters can skip unrelated files and row groups.
    """

    def __init__(self, warehouse: Warehouse, table: Table, fan_in: int = 16):
        self.folder = warehouse.folder(table)
        self.table = table
        self.fan_in = fan_in

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        runs = (self.folder / name for name in self.folder.names())
        batch_ids = [
            run.read_note(BATCH_METADATA_FILE)["batch"]
            for run in runs
            if run.has(BATCH_METADATA_FILE)
        ]
        return max(batch_ids, default=-1) + 1

    def write(self, rows: DataFrame, batch: int, note: Any = None) -> None:
        """Write the rows for `batch`, with an optional small metadata `note` for the next batch."""
        *unchanged_runs, target_run = self._runs(batch + 1)
        day = calendar_date(self.table.time or lit(None))
        rows = rows.withColumns({"batch": lit(batch).cast("bigint"), "day": day})
        if runs_to_compact := self._runs(batch)[len(unchanged_runs) :]:
            rows = self._merge(self._scan(runs_to_compact).unionByName(rows))
            rows = rows.orderBy(self.table.time) if self.table.time else rows
        elif self.table.time:
            rows = rows.sortWithinPartitions("day")
        write_parquet(rows, target_run)
        target_run.write_note(BATCH_METADATA_FILE, {"batch": batch, "note": note})

    def read(self, before: int, during: Sequence[Period] | None = None) -> DataFrame:
        """Read all batches preceding `before`, optionally filtered to the `during` date ranges."""
        return self.versions(before, during).drop("batch")

    def versions(
        self, before: int, during: Sequence[Period] | None = None
    ) -> DataFrame:
        """Like `read`, but keep the `batch` column. May include superseded row versions."""
        rows = self._scan(self._runs(before))
        if during is not None:
            period_filters = (col("day").between(*period) for period in during)
            rows = rows.filter(reduce(operator.or_, period_filters, lit(False)))
        return rows.drop("day")

    def note(self, before: int) -> Any:
        """Return the metadata note of the batch preceding `before`, or None if `before` is 0."""
        return (
            self._runs(before)[-1].read_note(BATCH_METADATA_FILE)["note"]
            if before
            else None
        )

    def _merge(self, versions: DataFrame) -> DataFrame:
        return versions

    def _runs(self, batch_count: int) -> list[Folder]:
        """Return the run folders that hold the first `batch_count` batches, oldest first."""
        runs, level = [], 0
        while batch_count:
            batch_count, run_count = divmod(batch_count, self.fan_in)
            runs[:0] = (
                self.folder / f"level-{level}-{slot:02d}" for slot in range(run_count)
            )
            level += 1
        return runs

    def _scan(self, runs: Sequence[Folder]) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.table.schema}, batch bigint, day date"
        if not runs:
            return create_local_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(*(run.path for run in runs))


class KeyedTable(AppendLog):
    """A merge-on-read table with one row per key. Upsert cost scales with the changed rows."""

    def upsert(self, rows: DataFrame, batch: int, note: Any = None) -> None:
        """Upsert `rows` (at most one per key) as the next batch or a retry of the latest batch."""
        expected_batch = self.next_batch()
        if batch not in (expected_batch, expected_batch - 1):
            raise TillhouseError(
                f"{self.folder.path} expects batch {expected_batch}, not {batch}"
            )
        self.write(rows, batch, note)

    def read(
        self,
        before: int | None = None,
        during: Sequence[Period] | None = None,
        only: LookupTable | None = None,
    ) -> DataFrame:
        """Read the latest row per key, optionally `before` a batch and limited to keys in `only`.

        If `during` is given, return each key's latest row within those date ranges.
        """
        rows = self.versions(self.next_batch() if before is None else before, during)
        columns = [name for name in rows.columns if name != "batch"]
        return self._merge(only.join(rows, "left_semi") if only else rows).select(
            *columns
        )

    def _merge(self, versions: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.table.keys).orderBy(desc("batch"))
        )
        return versions.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


def get_covering_periods(
    days: Iterable[date], before: int = 0, after: int = 0
) -> list[Period]:
    """Pad each date by `before` and `after` days, then merge overlapping or adjacent ranges."""
    periods = []
    min_ordinal = date.min.toordinal()
    max_ordinal = date.max.toordinal()
    for day in sorted(map(date.toordinal, days)):
        start, end = max(day - before, min_ordinal), min(day + after, max_ordinal)
        if periods and start <= periods[-1][1] + 1:
            start, _ = periods.pop()
        periods.append((start, end))
    return [(date.fromordinal(start), date.fromordinal(end)) for start, end in periods]
