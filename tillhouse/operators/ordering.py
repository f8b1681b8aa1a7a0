"""Distributed row numbers, running totals and exact quantiles.

A window over a whole table, or over one heavily skewed group, runs in a single task.
These operators instead sort the rows into range partitions, called blocks, aggregate each block,
and derive each block's offset from those summaries. Range bounds are sampled, so the blocks are
checkpointed: the summaries and the rows must use the same partition boundaries.
"""

from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.columns import ColumnOrName
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import checkpoint_with_metrics
from tillhouse.session import create_local_dataframe

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
SLOT_BITS = 33
BINS_PER_LOG_UNIT = 256
# Up to this many rows are sorted with a top-N query, which takes one job instead of four.
TOP_LIST_ROWS = 5_000
MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


class QuantileBounds(NamedTuple):
    """The (`value`, key) rows just below and above a quantile; equal if it falls on a row."""

    low: Row
    high: Row


def add_row_numbers(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName] = (),
    after: int = 0,
) -> DataFrame:
    """Add consecutive row numbers starting at `after` + 1. Rows shuffle only with `order_by`."""
    indexed, block_ranges = _assign_slots_and_count(rows, order_by)
    offsets = [
        (block, start - (block << SLOT_BITS))
        for block, start in block_ranges.starts.items()
    ]
    row_number = col("_slot") + after + 1
    if any(offset for _, offset in offsets):
        # Safe to broadcast: there is only one row per partition.
        offsets_df = create_local_dataframe(
            rows.sparkSession, offsets, "_block int, _shift bigint"
        )
        indexed = indexed.join(broadcast(offsets_df), "_block")
        row_number = row_number + col("_shift")
    return indexed.withColumn(output_col, row_number).drop("_block", "_slot", "_shift")


def add_row_numbers_to_scan(scan: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1 to a Parquet scan, which may be filtered.

    A column-pruned first scan counts each task's output rows, so no row is shuffled or copied.
    Both scans must use the same file splits: the split count, which would otherwise vary with the
    number of executors, is pinned for the session, and an uncounted split fails the job.
    """
    spark = scan.sparkSession
    split_cols = ["_block", "_file", "_start", "_length"]
    if spark.conf.get(MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    metadata_cols = (
        col(f"_metadata.file_{field}")
        for field in ("path", "block_start", "block_length")
    )
    with_splits = scan.withColumns(
        dict(zip(split_cols, [spark_partition_id(), *metadata_cols], strict=True))
    )
    preceding_blocks = Window.orderBy("_block").rangeBetween(
        Window.unboundedPreceding, -1
    )
    first_row_number = coalesce(F.sum("count").over(preceding_blocks), lit(0)) + 1
    split_offsets = (
        with_splits.groupBy(*split_cols)
        .count()
        .select(*split_cols, first_row_number.alias("_first"))
    )

    row_index = monotonically_increasing_id().bitwiseAND((1 << SLOT_BITS) - 1)
    joined = lookup_join(
        with_splits.withColumn("_slot", row_index), split_offsets, split_cols, "left"
    )
    unknown_split_error = raise_error(
        "the settings that split files changed while rows were numbered"
    )
    row_number = coalesce("_first", unknown_split_error) + col("_slot")
    return joined.withColumn(output_col, row_number).drop(
        *split_cols, "_slot", "_first"
    )


def add_row_numbers_to_table(table: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1 to an unfiltered scan of a Parquet table.

    Each row already has a stable index within its file, so no row is shuffled or copied.
    Only the per-file row counts are sorted.
    """
    indexed = table.withColumns(
        {"_file": col("_metadata.file_path"), "_index": col("_metadata.row_index")}
    )
    file_counts = indexed.groupBy("_file").count()
    first_row_number = (
        F.sum("count").over(_cumulative_window([], ["_file"])) - col("count") + 1
    )
    joined = lookup_join(
        indexed, file_counts.select("_file", first_row_number.alias("_first")), "_file"
    )
    return joined.withColumn(output_col, col("_first") + col("_index")).drop(
        "_file", "_index", "_first"
    )


def rank_rows(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
    summing: str | None = None,
) -> DataFrame:
    """Add a 1-based `rank` within each group, and `group_size`. Group keys must not be null.

    With `summing`, also add that column's inclusive `running` sum and its group `total`.
    """
    indexed, _ = _assign_slots(rows, [*within, *order_by])
    new_cols = {
        "rank": col("_rows_before") + col("_slot") - col("_first_slot") + 1,
        "group_size": col("_rows_total"),
    }
    if summing:
        block_running_sum = F.sum(summing).over(
            _cumulative_window([*within, "_block"], ["_slot"])
        )
        new_cols |= {
            "running": col("_sum_before") + block_running_sum,
            "total": col("_sum_total"),
        }
    joined = lookup_join(
        indexed, _compute_block_summaries(indexed, within, summing), [*within, "_block"]
    )
    return joined.select(
        *rows.columns, *(expr.alias(name) for name, expr in new_cols.items())
    )


def compute_exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    key: str,
    parts: int,
    discrete: Sequence[str] = (),
    keyless: Sequence[str] = (),
) -> dict[str, list[QuantileBounds]]:
    """Return the rows bounding the quantiles 0, 1/`parts`, ..., 1 of each numeric column.

    Among n sorted rows, quantile k lies at zero-based position k*(n-1)/parts. Ties are broken by
    the unique `key`. A histogram identifies the bins that contain a quantile, and only the rows
    in those bins are sorted.

    `discrete` columns have low cardinality and get one bin per value. Those that are also
    `keyless` skip the sort and get a null key.
    """
    unpivoted = rows.unpivot([key], list(columns), "column", "value")
    log_bin = F.expr(f"floor(signum(value) * log1p(abs(value)) * {BINS_PER_LOG_UNIT})")
    bin_expr = when(col("column").isin(*discrete), col("value")).otherwise(log_bin)
    unpivoted = unpivoted.withColumn("bin", bin_expr)
    histogram = sorted(unpivoted.groupBy("column", "bin").count().collect())
    bound_locations = {}
    for column in columns:
        bin_ranges = _RowRanges(
            {row.bin: row["count"] for row in histogram if row.column == column}
        )
        positions = (
            divmod(step * (bin_ranges.total - 1), parts)
            for step in range(parts + 1)
            if bin_ranges.total
        )
        bound_locations[column] = [
            (bin_ranges.locate(pos), bin_ranges.locate(pos + bool(remainder)))
            for pos, remainder in positions
        ]

    keyed_cols = set(columns) - set(keyless)
    targets = {
        (column, *location)
        for column in keyed_cols
        for pair in bound_locations[column]
        for location in pair
    }
    target_rows = (
        _collect_rows_from_bins(unpivoted, histogram, targets, key) if targets else {}
    )

    def get_row(column: str, bin_id: Any, index: int) -> Row:
        return target_rows.get((column, bin_id, index), Row("value", key)(bin_id, None))

    return {
        column: [
            QuantileBounds(get_row(column, *low), get_row(column, *high))
            for low, high in pairs
        ]
        for column, pairs in bound_locations.items()
    }


def compute_quantile_bounds(
    rows: DataFrame,
    within: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[int],
    parts: int,
) -> DataFrame:
    """Compute bounds like `compute_exact_quantiles`, but as a DataFrame for any number of groups.

    Returns the group keys, `step`, the `order_by` values bounding the quantile `step`/`parts` as
    structs `low` and `high`, and the interpolation `fraction` between them. End `order_by` with a
    nearly unique column so that tied values can be split across blocks.
    """
    indexed, _ = _assign_slots(rows.select(*within, *order_by), [*within, *order_by])
    target_slots = (
        _compute_block_summaries(indexed, within)
        .withColumn("step", explode(lit(list(steps))))
        .selectExpr("*", "step * (_rows_total - 1) AS _scaled")
        .selectExpr(
            "*",
            f"pmod(_scaled, {parts}) / {parts} AS fraction",
            f"explode(array(_scaled div {parts}, (_scaled + {parts - 1}) div {parts})) AS _at",
        )
        .filter("_at >= _rows_before AND _at < _rows_before + _rows")
        .selectExpr("step", "fraction", "_first_slot + _at - _rows_before AS _slot")
    )
    sort_key = struct(*order_by)
    return (
        lookup_join(indexed, target_slots, "_slot")
        .groupBy(*within, "step", "fraction")
        .agg(F.min(sort_key).alias("low"), F.max(sort_key).alias("high"))
    )


def interpolate_quantile(field: str) -> Column:
    """Linearly interpolate a numeric `field` between the bounds from `compute_quantile_bounds`."""
    low = col("low")[field]
    high = col("high")[field]
    return low + (high - low) * col("fraction")


class _RowRanges:
    """Named, contiguous row ranges in the order given."""

    def __init__(self, sizes: Mapping[Any, int]):
        *starts, self.total = accumulate(sizes.values(), initial=0)
        self.starts = dict(zip(sizes, starts, strict=True))

    def locate(self, position: int) -> tuple[Any, int]:
        """Return the name of the range containing `position` and the offset within it."""
        name = list(self.starts)[bisect_right(list(self.starts.values()), position) - 1]
        return name, position - self.starts[name]


def _collect_rows_from_bins(
    df: DataFrame, histogram: Iterable[Row], targets: set[tuple], key: str
) -> dict[tuple, Row]:
    """Collect the `value` and key at each (column, bin, index) target, sorting only those bins."""
    target_bins = {(column, bin_id) for column, bin_id, _ in targets}
    bin_ranges = _RowRanges(
        {row[:2]: row["count"] for row in histogram if row[:2] in target_bins}
    )
    positions = {
        target: bin_ranges.starts[target[:2]] + target[2] for target in targets
    }
    predicates = (
        f"column = '{column}' AND bin = {bin_id}" for column, bin_id in target_bins
    )
    df = df.filter(" OR ".join(predicates)).drop("bin")
    order_by = ["column", "value", key]
    if bin_ranges.total <= TOP_LIST_ROWS:
        sorted_rows = df.orderBy(*order_by).select("value", key).take(bin_ranges.total)
        return {target: sorted_rows[position] for target, position in positions.items()}

    indexed, block_ranges = _assign_slots_and_count(df, order_by)
    locations = {
        target: block_ranges.locate(position) for target, position in positions.items()
    }
    targets_by_slot = {
        (block << SLOT_BITS) + index: target
        for target, (block, index) in locations.items()
    }
    matched = indexed.filter(f"_slot IN ({', '.join(map(str, targets_by_slot))})")
    return {
        targets_by_slot[slot]: row
        for slot, row in matched.select("_slot", struct("value", key)).collect()
    }


def _assign_slots_and_count(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, _RowRanges]:
    """Return the indexed rows and their block ranges. Collects one row count per partition."""
    indexed, max_slot = _assign_slots(rows, order_by)
    if not max_slot >> SLOT_BITS:
        return indexed, _RowRanges({0: max_slot + 1})
    return indexed, _RowRanges(
        dict(sorted(indexed.groupBy("_block").count().collect()))
    )


def _assign_slots(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Assign each row a stable partition ID (`_block`) and row ID (`_slot`).

    Slots are unique, increasing, and consecutive within a block. Also returns the maximum slot.
    """
    ordered = rows.orderBy(*order_by) if order_by else rows
    with_slots = ordered.withColumn("_slot", monotonically_increasing_id())
    indexed, metrics = checkpoint_with_metrics(with_slots, last=F.max("_slot"))
    block = shiftright("_slot", SLOT_BITS).cast("int")
    return indexed.withColumn("_block", block), metrics["last"] or 0


def _compute_block_summaries(
    indexed: DataFrame, within: Sequence[str], summing: str | None = None
) -> DataFrame:
    """Compute `_rows` and `_sum` per group and block, with preceding-block and group totals.

    The windows process at most one row per partition for each group.
    """
    aggregations = {"_rows": count("*")} | ({"_sum": F.sum(summing)} if summing else {})
    summaries = indexed.groupBy(*within, "_block").agg(
        F.min("_slot").alias("_first_slot"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    running_window = _cumulative_window(within, ["_block"])
    group_window = Window.partitionBy(*within)
    return summaries.withColumns(
        {
            f"{name}_before": F.sum(name).over(running_window) - col(name)
            for name in aggregations
        }
        | {f"{name}_total": F.sum(name).over(group_window) for name in aggregations}
    )


def _cumulative_window(within: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*within).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
