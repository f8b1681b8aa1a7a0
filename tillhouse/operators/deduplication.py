"""Duplicate row counting for tables and deduplication for streams."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.operators.joins import estimate_num_partitions
from tillhouse.session import register_module_by_value

register_module_by_value(__name__)


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count as `copies`. `df` is read twice.

    A plain `groupBy` holds every distinct row of a file split in memory, taking many times the
    split's size. Here duplicates are pre-aggregated only within each Arrow batch, which is enough
    to keep a heavily duplicated row from overloading a task. The partial counts are then summed
    using a partition count based on the input size.
    """
    schema = df.withColumn("copies", lit(1).cast("bigint")).schema
    partial_counts = df.mapInArrow(_count_in_batches, schema)
    grouped = partial_counts.repartition(
        estimate_num_partitions(df), *df.columns
    ).groupBy(*df.columns)
    return grouped.agg(F.sum("copies").alias("copies"))


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key over the stream's lifetime. Select the required columns first.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so all duplicates of
    a hot key would go to one task. Each Arrow batch is therefore deduplicated map-side first.
    """
    return df.mapInArrow(
        partial(_deduplicate_batches, list(keys)), df.schema
    ).dropDuplicates(list(keys))


def _count_in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = batch.schema.names
        counts = (
            pa.table(batch)
            .group_by(columns, use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.select(columns).append_column(
            "copies", counts["count_all"]
        ).to_batches()


def _deduplicate_batches(
    keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = pa.table(batch.select(keys)).append_column(
            "_row", [np.arange(batch.num_rows)]
        )
        first_rows = indexed.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        yield batch.take(first_rows["_row_min"].to_numpy())
