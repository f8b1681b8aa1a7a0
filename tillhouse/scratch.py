"""Scratch storage in the cluster's shared folder, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.errors import ConfigurationError
from tillhouse.sources.files import Folder, WorkFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
JOB_FOLDER_SETTING = "spark.tillhouse.jobFolder"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_single_process(spark):
            raise ConfigurationError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared folder."""
    parent = spark.conf.get(JOB_FOLDER_SETTING, None) or get_shared_folder(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def work_folder(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a temporary folder under the shared folder and delete it on exit."""
    folder = WorkFolder(Folder(spark, get_shared_folder(spark)), label)
    try:
        yield folder
    finally:
        folder.discard()


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope the session's `new_scratch_path` calls to a job folder that is deleted on exit.

    Any results needed afterwards must be written elsewhere before the block ends.
    """
    with work_folder(spark, "job") as folder:
        spark.conf.set(JOB_FOLDER_SETTING, folder.path)
        try:
            yield
        finally:
            spark.conf.unset(JOB_FOLDER_SETTING)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, computing the DataFrame once and truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute aggregate `metrics` in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed, observation.get


def compute_metrics(rows: DataFrame, /, **metrics: Column) -> dict[str, Any]:
    """Compute aggregate `metrics` over `rows` in a single stage, without a shuffle."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    observed.write.format("noop").mode("append").save()
    return observation.get


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Intended for large DataFrames that are read repeatedly.

    This has a higher startup cost than `checkpoint`, but uses far less storage, is faster to
    read and supports column pruning.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "spill"))


@contextmanager
def spilled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` as a temporary Parquet table that is deleted on exit."""
    with workspace(rows.sparkSession) as materialize:
        yield materialize(rows)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize_to_parquet` whose tables are all deleted on exit."""
    with work_folder(spark, "spill") as folder:
        yield lambda rows: _write_and_read_back(
            rows, f"{folder.path}/{uuid.uuid4().hex}"
        )


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
