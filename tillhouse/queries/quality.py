"""Data quality checks for incoming uploads and loaded invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import bronze, silver
from tillhouse.plans import cleaning, quality, sheets, workbooks
from tillhouse.queries.common import create_warehouse, read_lines, read_sales
from tillhouse.schemas import LINE_COLUMNS
from tillhouse.sources.inputs import read_input
from tillhouse.sources.workbooks import (
    parse_workbooks,
    uploads_to_files,
    extract_workbook_id,
)


def workbook_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List uploaded files and sheets with their size and whether they are readable and complete."""
    parsed_rows = parse_workbooks(
        uploads_to_files(read_input(spark, data_dir, "workbooks"))
    )
    manifest = workbooks.workbook_manifest(parsed_rows)
    return manifest.withColumn("file", extract_workbook_id()).withColumnRenamed(
        "file", "workbook_id"
    )


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate workbook uploads and match each to the original upload."""
    return quality.find_duplicate_uploads(read_input(spark, data_dir, "workbooks"))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sheet's headers to column names and flag the standard columns."""
    return sheets.normalize_headers(read_input(spark, data_dir, "sheet_rows"))


def union_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union sheets with different schemas by column name into one table of strings."""
    return sheets.union_sheets(read_input(spark, data_dir, "sheet_rows"))


def cast_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast sheet rows, quarantine malformed ones, and return both typed and quarantined rows."""
    warehouse = create_warehouse(spark)
    bronze.load_sheet_rows(warehouse, read_input(spark, data_dir, "sheet_rows"))
    malformed = warehouse.read(bronze.QUARANTINED_SHEET_ROWS).drop("original")
    return malformed.unionByName(
        warehouse.read(bronze.TYPED_SHEET_ROWS), allowMissingColumns=True
    )


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, rejected and output rows for each cleaning rule."""
    return cleaning.row_audit(read_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that fail cleaning and return the stored rows with rejection reasons."""
    warehouse = create_warehouse(spark)
    silver.quarantine_rejects(warehouse, read_lines(spark, data_dir))
    return warehouse.read(silver.REJECTED_LINES).select(*LINE_COLUMNS, "reason")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales lines and the excess revenue they add."""
    return quality.repeated_lines(read_sales(spark, data_dir))


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column for missing values, cardinality, skew and formatting issues."""
    return quality.profile_bronze(read_lines(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting customer countries and product descriptions, with the resolved values."""
    return quality.find_label_conflicts(read_sales(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw invoice line totals with reported revenue by month."""
    return quality.reconcile_revenue(read_lines(spark, data_dir))
