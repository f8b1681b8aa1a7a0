"""Incrementally load dimensions and the order line fact, preserving existing surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from tillhouse.operators.joins import filter_history_by_keys
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.plans import cleaning, star
from tillhouse.scratch import checkpoint_with_metrics
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDER_LINE,
    Table,
)
from tillhouse.sources.warehouse import Warehouse

PRODUCT_LIST = Table("gold", "product_list", f"{DIM_PRODUCT.schema}, action string")
# The order line fact with `message_id` added to its schema. Appended rows keep their message id,
# so the fact tracks what has been loaded without a state table that a crash could leave stale.
LOADED_LINES = Table(
    "gold", FACT_ORDER_LINE.name, f"message_id bigint, {FACT_ORDER_LINE.schema}"
)


def upsert_product_list(warehouse: Warehouse, sales: DataFrame) -> dict[str, int]:
    """Upsert products from `sales` into `gold.product_list` and return counts per `action`."""
    warehouse.recover(PRODUCT_LIST)
    existing = warehouse.read(PRODUCT_LIST)
    incoming = star.resolve_product_descriptions(sales).withColumnRenamed(
        "description", "current"
    )
    actions = {
        "inserted": isnull("product_id"),
        "kept": isnull("current"),
        "unchanged": col("current") == col("description"),
        "updated": col("current") != col("description"),
    }
    joined, metrics = checkpoint_with_metrics(
        existing.join(incoming, "stock_code", "full").select(
            "product_id",
            "stock_code",
            coalesce("current", "description").alias("description"),
            coalesce(*(when(cond, name) for name, cond in actions.items())).alias(
                "action"
            ),
        ),
        last_id=F.max("product_id"),
        **{name: count_if(col("action") == name) for name in actions},
    )
    last_id = metrics.pop("last_id") or 0
    inserted = star.assign_product_ids(
        joined.filter("product_id IS NULL"), after=last_id
    )
    merged = joined.filter("product_id IS NOT NULL").unionByName(
        inserted.withColumn("action", lit("inserted"))
    )
    warehouse.rewrite(PRODUCT_LIST, merged)
    return metrics


def append_order_lines(warehouse: Warehouse, feed: DataFrame) -> dict[str, int]:
    """Insert missing dimension rows, then append the feed's new sales to the order line fact.

    Returns the number of rows added to each table. Customer scores are not recomputed.
    """
    targets = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, LOADED_LINES)
    for table in targets:
        warehouse.recover(table)
    loaded_ids = filter_history_by_keys(
        appended_lines(warehouse).select("message_id"), feed, "message_id"
    )
    sales = add_row_numbers(
        cleaning.extract_feed_sales(feed).join(loaded_ids, "message_id", "left_anti"),
        "order_line_id",
        ["arrived_at", "message_id"],
        after=_max_id(warehouse, FACT_ORDER_LINE, "order_line_id"),
    )

    def filter_new_rows(df: DataFrame, table: Table, join_key: str) -> DataFrame:
        return df.join(warehouse.read(table), join_key, "left_anti")

    def add_customers() -> int:
        customers = filter_new_rows(
            star.build_dim_customer(sales), DIM_CUSTOMER, "customer_id"
        )
        return warehouse.append(DIM_CUSTOMER, customers)

    def add_products() -> int:
        products = filter_new_rows(
            star.resolve_product_descriptions(sales), DIM_PRODUCT, "stock_code"
        )
        last_id = _max_id(warehouse, DIM_PRODUCT, "product_id")
        return warehouse.append(DIM_PRODUCT, star.assign_product_ids(products, last_id))

    def add_dates() -> int:
        dates = filter_new_rows(star.get_sale_dates(sales), DIM_DATE, "full_date")
        last_id = _max_id(warehouse, DIM_DATE, "date_id")
        return warehouse.append(DIM_DATE, star.assign_date_ids(dates, last_id))

    row_counts = run_concurrently(
        warehouse.spark, add_customers, add_products, add_dates
    )
    lines = star.build_order_lines(
        sales,
        warehouse.read(DIM_PRODUCT),
        warehouse.read(DIM_DATE),
        "message_id",
        "order_line_id",
    )
    row_counts.append(warehouse.append(LOADED_LINES, lines))
    return {table.name: count for table, count in zip(targets, row_counts, strict=True)}


def appended_lines(warehouse: Warehouse) -> DataFrame:
    """Return the order line fact rows loaded from the feed, including their `message_id`."""
    return warehouse.read(LOADED_LINES).filter("message_id IS NOT NULL")


def _max_id(warehouse: Warehouse, table: Table, column: str) -> int:
    return warehouse.read(table).agg(F.max(column)).first()[0] or 0
