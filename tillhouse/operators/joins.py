"""Skew-resistant joins for data in which one key holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillhouse.scratch import checkpoint, checkpoint_with_metrics, compute_metrics

BROADCAST_BYTES_CONF = "spark.tillhouse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# A small table may have thousands of tiny partitions; coalesce them to about this size.
TASK_BYTES = 8 * 1024 * 1024
FIELD_BYTES = 16
# Target partition size for tasks that hold all their rows in memory.
PARTITION_BYTES_CONF = "spark.tillhouse.partitionBytes"
DEFAULT_PARTITION_BYTES = 128 * 1024 * 1024

HOT_KEY_SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1_000
SALTS_PER_PARTITION = 4


class LookupTable:
    """A reusable lookup table with one or a few rows per join key.

    The table is materialized once and its size is estimated in the same pass. Small tables are
    broadcast. Others use a shuffle join, with hot keys salted to spread their rows across tasks.

    Set `stored` for a plain scan of immutable files, which needs no checkpoint. Set `large` for a
    table known to grow with the other side of the join, to skip size estimation and broadcasting.
    """

    def __init__(
        self,
        table: DataFrame,
        on: str | Sequence[str],
        stored: bool = False,
        large: bool = False,
    ):
        self.keys = [on] if isinstance(on, str) else list(on)
        size_bytes = F.sum(_estimate_row_bytes(table))
        if large:
            self.table = table if stored else checkpoint(table)
            metrics = {"size": math.inf}
        elif stored:
            self.table = table
            metrics = compute_metrics(table, size=size_bytes)
        else:
            self.table, metrics = checkpoint_with_metrics(table, size=size_bytes)
        self.size = metrics["size"] or 0
        self.is_empty = not self.size
        self.is_small = self.size <= _get_broadcast_threshold(table.sparkSession)

    def join(
        self, df: DataFrame, how: str = "inner", skewed_as: DataFrame | None = None
    ) -> DataFrame:
        """Join `df` to the lookup table; `how` is inner, left, left_semi or left_anti.

        If `df` is expensive to compute, pass a scan as `skewed_as` to sample for hot keys instead.
        """
        if self.is_small:
            coalesced = self.table.coalesce(self.size // TASK_BYTES + 1)
            return df.join(broadcast(coalesced), self.keys, how)
        hot_keys = broadcast(
            _find_hot_keys(df if skewed_as is None else skewed_as, self.keys)
        )
        num_salts = coalesce("_salts", lit(1))
        # Salt by partition ID because, unlike a random number, it is stable across task retries.
        partition_id = spark_partition_id()
        has_null_key = array_contains(array(*map(isnull, self.keys)), True)
        salt = when(has_null_key, partition_id).otherwise(pmod(partition_id, num_salts))
        salted = df.join(hot_keys, self.keys, "left").withColumn("_salt", salt)
        replicated = self.table.join(hot_keys, self.keys, "left").withColumn(
            "_salt", _explode_range(num_salts)
        )
        joined = salted.drop("_salts").join(
            replicated.drop("_salts"), [*self.keys, "_salt"], how
        )
        return joined.drop("_salt")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_as: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a single-use lookup `table`; see `LookupTable`."""
    return LookupTable(table, on).join(df, how, skewed_as)


def filter_history_by_keys(
    history: DataFrame, df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Semi-join a large `history` to the keys of `df`. A small key set avoids shuffling it."""
    join_keys = [on] if isinstance(on, str) else on
    return lookup_join(
        history, df.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key_counts: DataFrame,
    on: Sequence[str],
    tile_size: int = 1_024,
) -> DataFrame:
    """Run a many-to-many inner join that spreads each hot key across many tasks.

    `key_counts` lists the keys to join, with approximate `left_rows` and `right_rows` counts.
    Both sides of a key are hashed into buckets of about `tile_size` rows, and each pair of buckets
    becomes a separate join key.
    """
    bucket_counts = [
        ceil(col(side) / tile_size).cast("int") for side in ("left_rows", "right_rows")
    ]
    grid = LookupTable(
        key_counts.select(*on, *bucket_counts).toDF(*on, "_rows", "_columns"), on
    )
    left_tiles = grid.join(left).select(
        *left.columns,
        pmod(F.hash(*left.columns), col("_rows")).alias("_row"),
        _explode_range(col("_columns")).alias("_column"),
    )
    right_tiles = grid.join(right).select(
        *right.columns,
        _explode_range(col("_rows")).alias("_row"),
        pmod(F.hash(*right.columns), col("_columns")).alias("_column"),
    )
    # Use a fixed partition count because input size is a poor predictor of this join's cost.
    tile_keys = [*on, "_row", "_column"]
    num_partitions = get_shuffle_partitions(left)
    left_tiles = left_tiles.repartition(num_partitions, *tile_keys)
    right_tiles = right_tiles.repartition(num_partitions, *tile_keys)
    return left_tiles.join(right_tiles.hint("merge"), tile_keys).drop("_row", "_column")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame, size_bytes: int | None = None) -> int:
    """Return the shuffle partition count, raised if needed for each partition to fit in memory.

    `size_bytes` is the in-memory size of `df`. If omitted, it is estimated with a scan.
    """
    if size_bytes is None:
        size_bytes = df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0
    partition_bytes = int(
        df.sparkSession.conf.get(PARTITION_BYTES_CONF, str(DEFAULT_PARTITION_BYTES))
    )
    return max(get_shuffle_partitions(df), math.ceil(size_bytes / partition_bytes))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, or 0 if the session has disabled broadcast joins."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def _find_hot_keys(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return the top `MAX_HOT_KEYS` keys in a sample, with `_salts` proportional to row count.

    Sampling only affects load balancing: any key it misses is joined without salting.
    """
    key_counts = (
        df.select(*join_keys)
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(*join_keys)
        .count()
    )
    hot_keys, metrics = checkpoint_with_metrics(
        key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS), rows=F.sum("count")
    )
    salts_per_row = (
        SALTS_PER_PARTITION * get_shuffle_partitions(df) / (metrics["rows"] or 1)
    )
    return hot_keys.select(
        *join_keys, ceil(col("count") * salts_per_row).cast("int").alias("_salts")
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's in-memory size in bytes, erring on the high side."""
    row_bytes = lit(FIELD_BYTES * (len(table.columns) + 1)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_bytes += coalesce(octet_length(to_json(field.name)) * 4, lit(0))
    return row_bytes
