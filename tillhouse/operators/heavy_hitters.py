"""Heavy hitter (frequent value) detection using mergeable Misra-Gries sketches."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.scratch import checkpoint_with_metrics
from tillhouse.session import register_module_by_value

register_module_by_value(__name__)


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Return every `value` that occurs in at least `min_share` of the `total` non-null rows.

    Regardless of row order, a value's `estimate` never overcounts, and undercounts by at most
    `error` times the total. Values with a share as low as `min_share` - `error` may also be
    returned. Each partition shuffles at most 1/`error` counters, whatever the column's cardinality.
    """
    values = df.select(col(column).alias("value")).dropna()
    sketches = values.mapInArrow(
        partial(_sketch_partition, math.ceil(1 / error)),
        f"value {values.dtypes[0][1]}, estimate bigint, seen bigint",
    )
    merged, metrics = checkpoint_with_metrics(
        sketches.groupBy("value").sum("estimate", "seen").toDF(*sketches.columns),
        total=F.sum("seen"),
    )
    total = metrics["total"] or 0
    return merged.filter(col("estimate") >= (min_share - error) * total).select(
        "value", "estimate", lit(total).cast("bigint").alias("total")
    )


def _sketch_partition(
    capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counters, plus a row with a null `value` and the row count in `seen`."""
    counters, row_count = [], 0
    for batch in batches:
        row_count += batch.num_rows
        increments = pa.table(
            {"value": batch["value"], "estimate": np.ones(batch.num_rows, np.int64)}
        )
        combined = pa.concat_tables([*counters, increments])
        summed = combined.group_by("value", use_threads=False).aggregate(
            [("estimate", "sum")]
        )
        counts = summed["estimate_sum"].to_numpy()
        if len(counts) > capacity:
            counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
        counters = [
            pa.table({"value": summed["value"], "estimate": counts}).filter(counts > 0)
        ]
    if counters:
        sketch = [*counters, pa.table({"seen": [row_count]})]
        yield from pa.concat_tables(sketch, promote_options="default").to_batches()
