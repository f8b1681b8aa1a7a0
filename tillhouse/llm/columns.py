"""Shared helpers that corpus operators use to read text columns and add result columns.

Every operator treats null text as an empty string and preserves the other input columns. An input
column with the same name as a result column is overwritten.
"""

import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.operators.joins import lookup_join

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_digest() -> Column:
    """Return the 16-byte MD5 digest of `text`. Unlike an id, it is content-based and never null."""
    return unhex(md5(sanitize_text("text")))


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls `func` on whole Arrow batches of its input columns.

    Spark's default batch size suits narrow rows. With documents it would use hundreds of megabytes
    per worker, so the limit is set to `BATCH_BYTES` unless the session already configures one.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    # Mark as nondeterministic so Spark doesn't inline the UDF into a later filter and run it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def make_elementwise_udf(
    func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Like `make_batch_udf`, but call `func` per row, converting one row from Arrow at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [func(*(scalar.as_py() for scalar in row)) for row in rows], arrow_type
        )

    return make_batch_udf(apply, return_type)


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that won't collide with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a top-level column."""
    temp_col = temp_column_name("fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_results_by_digest(
    documents: DataFrame,
    results: DataFrame,
    **column_builders: Callable[[Column], Column],
) -> DataFrame:
    """Left-join `results` on the text `digest` and add one column per entry in `column_builders`.

    Each builder receives the other columns of `results` as a struct, or null for unmatched rows.
    """
    join_key = temp_column_name("digest")
    result_col = temp_column_name("found")
    lookup = results.select("digest", F.struct(*results.drop("digest").columns)).toDF(
        join_key, result_col
    )
    joined = lookup_join(
        documents.withColumn(join_key, text_digest()), lookup, join_key, "left"
    )
    new_columns = {
        name: builder(col(result_col)) for name, builder in column_builders.items()
    }
    return joined.withColumns(new_columns).drop(join_key, result_col)
