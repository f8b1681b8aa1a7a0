"""Read and write portable CSV files that round-trip losslessly through Spark."""

import uuid

from pyspark.sql import DataFrame, SparkSession

# Quotes are escaped by doubling (RFC 4180). Null is an empty field and an empty string is "".
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
MAX_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite `path` with CSV files partitioned by `partition_column`.

    Multiline CSV files are not splittable on read, so the number of rows per file is capped.
    """
    writer = (
        df.write.mode("overwrite").partitionBy(partition_column).options(**CSV_OPTIONS)
    )
    writer.options(
        partitionOverwriteMode="static", maxRecordsPerFile=MAX_ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    # With the default nullValue (an empty string), Spark would also read a quoted "" as null.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(**CSV_OPTIONS).csv(
        path, schema, multiLine=True, nullValue=null_sentinel
    )
