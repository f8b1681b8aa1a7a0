"""Deterministic, size-bounded training samples, independent of partitioning and row order."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from tillhouse.llm.columns import sanitize_text
from tillhouse.scratch import checkpoint

HASH_RANGE = 2**53
# The pre-filter oversamples by this factor before the exact row limit is applied.
OVERSAMPLING_FACTOR = 1.25


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row's `doc_id` checksum assigns it to `fold`; false for a null id."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def uniform_hash(*keys: str | Column) -> Column:
    """Hash `keys` to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(*keys), lit(HASH_RANGE)) / HASH_RANGE


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to `max_rows` rows with the lowest key hashes, pre-filtering to limit shuffling."""
    fraction = OVERSAMPLING_FACTOR * max_rows / max(df.count(), 1)
    return (
        df.filter(uniform_hash(*keys) < fraction)
        .orderBy(uniform_hash(*keys))
        .limit(max_rows)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labels and return their documents' `doc_id`, `text` and `label`.

    `labels` needs `doc_id` and `label` columns. Null ids and labels other than 0 or 1 are ignored.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    sampled_labels = bounded_sample(
        valid_labels.select("doc_id", "label"), max_rows, "doc_id"
    )
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    return texts.join(broadcast(sampled_labels), "doc_id")


def collect_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect a sample in deterministic order, capped at `max_rows` even with duplicate ids."""
    return checkpoint(df).orderBy(uniform_hash(*df.columns)).limit(max_rows).toArrow()
