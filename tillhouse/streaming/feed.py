"""Streaming source for the live invoice line feed, delivered to a folder as Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tillhouse.operators.joins import get_shuffle_partitions
from tillhouse.plans.cleaning import clean_transactions
from tillhouse.schemas import FEED_SCHEMA
from tillhouse.scratch import new_scratch_path
from tillhouse.streaming.runner import READ

FILES_PER_BATCH = 1_000
MIN_REPLAYED_ROWS_PER_FILE = 50_000
HOLDBACK_ROW_INTERVAL = 10


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the messages in a folder as a streaming DataFrame."""
    reader = spark.readStream.schema(FEED_SCHEMA).options(
        **file_stream_options(files_per_batch)
    )
    return reader.parquet(folder).observe(READ, count("*"))


def file_stream_options(files_per_batch: int) -> dict[str, object]:
    """Return the options for a streaming file source.

    `maxFileAge` is raised because by default Spark skips files a week older than the newest one.
    """
    return {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "365000d"}


def replay_feed(messages: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay archived messages as a stream of several micro-batches to rebuild a table.

    The archive does not record redelivery times, so every `HOLDBACK_ROW_INTERVAL`-th row is sent
    last. Duplicates then land in different batches, as they do on the live feed.
    """
    spark = messages.sparkSession
    folder = new_scratch_path(spark, "feed")
    target_file_count = math.ceil(
        messages.count() / num_batches / MIN_REPLAYED_ROWS_PER_FILE
    )
    files_per_batch = max(1, min(target_file_count, get_shuffle_partitions(messages)))
    indexed_df = messages.withColumn("_row", monotonically_increasing_id())
    sort_keys = (col("_row") % HOLDBACK_ROW_INTERVAL == 0, "arrived_at", "_row")
    partitioned_df = indexed_df.repartitionByRange(
        num_batches * files_per_batch, *sort_keys
    )
    partitioned_df.drop("_row").write.parquet(folder)
    return read_feed(spark, folder, files_per_batch)


def new_sales(feed: DataFrame, *columns: str) -> DataFrame:
    """Return `message_id` and `columns` per sale, dropping duplicates however late they arrive."""
    return (
        clean_transactions(feed)
        .select("message_id", *columns)
        .dropDuplicates(["message_id"])
    )
