"""Spark session setup and execution helpers."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even when an aggregation on the same key follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams checkpoint in every micro-batch; clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh or micro-batch generates more classes than the default 100-entry cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "tillhouse") -> SparkSession:
    """Build the CLI's Spark session. Master, memory and partitions come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name).config(map=SPARK_SETTINGS).getOrCreate()
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in argument order. If any action fails, the first exception in that
    order is raised after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
