"""Excel workbooks as a Spark source. Files are distributed across tasks and parsed on executors."""

import math
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, regexp_extract, url_decode
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.operators.joins import get_shuffle_partitions
from tillhouse.session import register_module_by_value
from tillhouse.sources import xlsx
from tillhouse.sources.files import list_input_files

register_module_by_value(xlsx.__name__)
register_module_by_value(__name__)

SUFFIX = ".xlsx"
FILE_OPTIONS = {"pathGlobFilter": "*.[xX][lL][sS][xX]"}
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
MIN_SPLIT_BYTES = 256 * 1024
MAX_SPLITS = 32


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.xlsx` files in a folder as `file` name, `length` and `content` columns."""
    return select_file_columns(
        spark.read.load(folder, format="binaryFile", **FILE_OPTIONS)
    )


def find_empty_workbooks(files: DataFrame) -> DataFrame:
    """Return `file` and `error` for each zero-byte workbook in a `read_workbook_files` scan.

    Spark lists empty files but assigns them to no task, so they are the input files with no row.
    """
    name = url_decode(expr("replace(substring_index(path, '/', -1), '+', '%2B')"))
    empty_df = (
        list_input_files(files)
        .select(name.alias("file"))
        .exceptAll(files.select("file"))
    )
    return empty_df.withColumn("error", lit("the file is empty"))


def select_file_columns(binary_files: DataFrame) -> DataFrame:
    """Select `file` name, `length` and `content` from Spark's `binaryFile` source."""
    return binary_files.selectExpr(
        "substring_index(path, '/', -1) AS file", "length", "content"
    )


def uploads_to_files(uploads: DataFrame) -> DataFrame:
    """Convert uploads to file rows, each with a unique, safe name containing its `workbook_id`."""
    name_expr = f"concat('upload_', workbook_id, '{SUFFIX}') AS file"
    return uploads.selectExpr(name_expr, "length(content) AS length", "content")


def parse_workbooks(
    files: DataFrame, min_split_bytes: int = MIN_SPLIT_BYTES
) -> DataFrame:
    """Parse uniquely named `files` into one row of cell strings per sheet row.

    Files are parsed without a shuffle unless one exceeds the target split size, in which case it
    is sent to several tasks. Each task decompresses the whole file (cheap) and parses only a
    subset of its rows (expensive). See `xlsx.parse_workbook`.
    """
    num_partitions = get_shuffle_partitions(files)
    total, largest = (
        size or 0 for size in files.agg(F.sum("length"), F.max("length")).first()
    )
    split_bytes = max(min_split_bytes, math.ceil(total / num_partitions))
    num_splits = expr(f"least(greatest(ceil(length / {split_bytes}), 1), {MAX_SPLITS})")
    splits = files.select("file", "content", num_splits.alias("shares"))
    splits = splits.withColumn("share", expr("explode(sequence(0, shares - 1))"))
    if largest > split_bytes:
        splits = splits.repartition(num_partitions)
    return splits.mapInArrow(xlsx.unpack_batches, from_arrow_schema(xlsx.ROW_SCHEMA))


def extract_workbook_id(file_col: str = "file") -> Column:
    """Extract the workbook ID from an `uploads_to_files` file name, or null for any other name."""
    return regexp_extract(file_col, r"^upload_(-?[0-9]+)\.", 1).try_cast("bigint")


def land_uploads(uploads: DataFrame, folder: str) -> int:
    """Write uploaded workbooks as files to an existing folder and return the file count.

    Executors write the files, so on a cluster the folder must be on shared storage.
    """
    counts = uploads_to_files(uploads).mapInArrow(
        partial(_save_files, folder), "files bigint"
    )
    return counts.agg(F.sum("files")).first()[0] or 0


def _save_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a temporary path and rename it, so task retries are idempotent."""
    if folder.startswith("file:") or "://" not in folder:
        fs = pyarrow.fs.LocalFileSystem()
        path = os.path.abspath(re.sub("^file:(//)?", "", folder))
    else:
        fs, path = pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
    for batch in batches:
        for name, content in zip(batch["file"], batch["content"], strict=True):
            temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            fs.move(temp_path, f"{path}/{name}")
        yield pa.record_batch({"files": [batch.num_rows]})
