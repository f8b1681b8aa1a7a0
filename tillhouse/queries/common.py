"""Shared input and setup helpers for queries."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.gold import build_gold
from tillhouse.jobs.silver import build_silver
from tillhouse.plans import cleaning, reports, rfm, star
from tillhouse.scratch import checkpoint, new_scratch_path
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Folder
from tillhouse.sources.inputs import read_input
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.workbooks import land_uploads

# Queries default to a fixed run date so that results are reproducible.
RUN_DATE = date(2026, 1, 1)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze invoice lines."""
    return read_input(spark, data_dir, "invoice_lines")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the invoice lines, keeping only valid sales."""
    return cleaning.clean_transactions(read_lines(spark, data_dir))


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Compute each customer's RFM measures, scores and segment."""
    return rfm.score_customers(rfm.rfm_measures(sales))


def compute_rfm_scores_with_country(sales: DataFrame) -> DataFrame:
    """Return the output of `compute_rfm_scores` with each customer's country appended."""
    scores, customers = run_concurrently(
        sales.sparkSession,
        lambda: compute_rfm_scores(sales),
        lambda: checkpoint(star.build_dim_customer(sales)),
    )
    return reports.build_customer_rfm(scores, customers)


def build_customer_fact(sales: DataFrame, run_date: date) -> DataFrame:
    """Build the customer fact table without building the full star schema."""
    scores, dates = run_concurrently(
        sales.sparkSession,
        lambda: compute_rfm_scores(sales),
        lambda: checkpoint(star.dim_date(sales, run_date)),
    )
    return star.build_fact_rfm_customer(scores, dates, run_date)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared folder."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_silver_warehouse(
    spark: SparkSession, data_dir: str, by_month: bool = False
) -> Warehouse:
    """Create a warehouse and load the cleaned sales into its silver table."""
    warehouse = create_warehouse(spark)
    build_silver(warehouse, read_lines(spark, data_dir), by_month)
    return warehouse


def create_gold_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> Warehouse:
    """Create a warehouse with the silver table and the gold star schema."""
    warehouse = create_silver_warehouse(spark, data_dir)
    build_gold(warehouse, run_date)
    return warehouse


def stage_workbooks(spark: SparkSession, data_dir: str) -> tuple[str, int]:
    """Stage uploaded workbooks as `.xlsx` files in a new folder; return its path and file count."""
    folder = Folder(spark, new_scratch_path(spark, "workbooks"))
    folder.create()
    return folder.path, land_uploads(
        read_input(spark, data_dir, "workbooks"), folder.absolute()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)
