"""Resolve conflicting labels to a single label per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when


def weighted_mode(label_col: str, weight_col: str) -> Column:
    """Aggregate one row per label to the highest-weight non-null label; ties go to the smallest."""
    candidate = struct(-col(weight_col), col(label_col).alias("label"))
    return F.min(when(col(label_col).isNotNull(), candidate))["label"]


def get_most_frequent_label(
    df: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Return the most frequent non-null label for each key, or null if the key has none.

    Labels are pre-aggregated, so a hot key shuffles one row per label and, unlike with `F.mode`,
    no task holds all of a key's labels in memory.
    """
    label_counts = df.groupBy(*keys, label_col).agg(count("*").alias("_rows"))
    return label_counts.groupBy(*keys).agg(
        weighted_mode(label_col, "_rows").alias(label_col)
    )
