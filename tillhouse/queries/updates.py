"""Table update queries. Each writes an initial state, applies an update and returns the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tillhouse.functions.dates import month_start
from tillhouse.jobs import (
    gold,
    gold_revisions,
    history,
    monthly_sales,
    retention,
    silver,
    star_updates,
)
from tillhouse.jobs.incremental_scores import CustomerState
from tillhouse.queries.common import (
    RUN_DATE,
    create_gold_warehouse,
    create_warehouse,
    read_lines,
    read_sales,
    create_silver_warehouse,
    union_all,
)
from tillhouse.schemas import SALE_COLUMNS
from tillhouse.sources.inputs import read_input
from tillhouse.sources.tables import CLEANED_TRANSACTIONS, RAW_LINES


def merge_invoice_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrected, voided and previously missing invoices and return the silver table."""
    warehouse = create_silver_warehouse(spark, data_dir, by_month=True)
    silver.merge_revisions(warehouse, _revisions(spark, data_dir))
    return warehouse.read(CLEANED_TRANSACTIONS).select(*SALE_COLUMNS)


def apply_revisions_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate invoice revisions to the star schema and return the changed customers."""
    warehouse = create_gold_warehouse(spark, data_dir)
    revisions = _revisions(spark, data_dir)
    gold_revisions.apply_revisions(warehouse, revisions, RUN_DATE)
    return warehouse.read(gold_revisions.CHANGED_CUSTOMERS)


def erase_dormant_customers(
    spark: SparkSession, data_dir: str, retention_days: int = retention.RETENTION_DAYS
) -> DataFrame:
    """Delete dormant customers from all layers and return deleted and retained counts per table."""
    warehouse = create_warehouse(spark)
    warehouse.replace(RAW_LINES, read_lines(spark, data_dir))
    silver.build_silver(warehouse)
    gold.build_gold(warehouse, RUN_DATE)
    removed_counts = retention.erase_dormant_customers(warehouse, retention_days)
    return union_all(
        retention.with_customer_key(warehouse.read(table)).agg(
            lit(table.name).alias("table_name"),
            lit(removed_counts[table.name]).cast("bigint").alias("rows_removed"),
            count("*").alias("rows_kept"),
            count_distinct(retention.CUSTOMER_KEY).alias("customers_kept"),
        )
        for table in retention.CUSTOMER_TABLES
    )


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products from current sales into the product list, preserving existing IDs."""
    warehouse = create_warehouse(spark)
    warehouse.replace(
        star_updates.PRODUCT_LIST, read_input(spark, data_dir, "known_products")
    )
    star_updates.upsert_product_list(warehouse, read_sales(spark, data_dir))
    return warehouse.read(star_updates.PRODUCT_LIST)


def append_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sales from the feed to the order line fact table and return the new rows."""
    warehouse = create_silver_warehouse(spark, data_dir)
    gold.build_sales_star(warehouse, RUN_DATE)
    star_updates.append_order_lines(warehouse, read_input(spark, data_dir, "line_feed"))
    return star_updates.appended_lines(warehouse)


def incremental_rfm_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to stored state one arrival month at a time and return the updated scores."""
    state = CustomerState(create_warehouse(spark))
    state.start(read_sales(spark, data_dir))
    feed = read_input(spark, data_dir, "line_feed")
    arrival_month = month_start("arrived_at")
    for (month,) in sorted(feed.select(arrival_month).distinct().collect()):
        state.apply(feed.filter(arrival_month == month))
    state.rescore()
    return state.scores()


def restate_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the months affected by the feed and return the monthly sales table."""
    warehouse = create_warehouse(spark)
    monthly_sales.summarise_months(warehouse, read_sales(spark, data_dir))
    monthly_sales.restate_months(warehouse, read_input(spark, data_dir, "line_feed"))
    return monthly_sales.read_months(warehouse)


def rfm_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return month-end RFM snapshots for every month with sales."""
    warehouse = create_warehouse(spark)
    history.backfill_snapshots(warehouse, read_sales(spark, data_dir))
    return history.read_snapshots(warehouse)


def _revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "invoice_revisions")
