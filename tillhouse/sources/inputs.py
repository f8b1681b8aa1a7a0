"""Input tables, stored as `<table>.parquet` in a single folder."""

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, which may be a single file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
