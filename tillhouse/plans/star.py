"""Build the star schema from sales: three dimension tables and two fact tables."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tillhouse.functions.dates import calendar_date, calendar_parts
from tillhouse.operators.joins import LookupTable
from tillhouse.operators.labels import get_most_frequent_label
from tillhouse.operators.ordering import add_row_numbers, add_row_numbers_to_scan
from tillhouse.plans.cleaning import filter_dated_sales
from tillhouse.plans.rfm import MEASURE_COLUMNS, SCORE_COLUMNS
from tillhouse.scratch import checkpoint
from tillhouse.session import run_concurrently

# Maps silver column names to gold column names where they differ.
GOLD_COLUMN_MAPPING = {
    "invoice": "invoice_no",
    "stockcode": "stock_code",
    "price": "unit_price",
    "total_price": "line_total",
}
ORDER_LINE_COLUMNS = (
    "invoice_no",
    "customer_id",
    "product_id",
    "invoice_date_id",
    "quantity",
    "unit_price",
    "line_total",
)
RFM_FACT_COLUMNS = (
    "rfm_id",
    "customer_id",
    "snapshot_date_id",
    *MEASURE_COLUMNS,
    *SCORE_COLUMNS,
    "rfm_score",
    "segment",
)


def build_gold_lines(sales: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Apply gold column names to sales, add `full_date` and drop dimension attributes.

    Reports that need no surrogate keys can use this output instead of building the order line
    fact table.
    """
    full_date = calendar_date().alias("full_date")
    lines = sales.select(
        *passthrough_cols, *GOLD_COLUMN_MAPPING, "customer_id", "quantity", full_date
    )
    return lines.withColumnsRenamed(GOLD_COLUMN_MAPPING)


def build_dim_customer(sales: DataFrame) -> DataFrame:
    """Build the customer dimension using the most frequent country on each customer's lines."""
    return get_most_frequent_label(sales, ["customer_id"], "country")


def filter_sales_with_product(sales: DataFrame) -> DataFrame:
    """Return the sales that have both a stock code and a description."""
    return sales.filter("stockcode IS NOT NULL AND description IS NOT NULL")


def resolve_product_descriptions(sales: DataFrame) -> DataFrame:
    """Return the most frequent description for each `stock_code` that has one."""
    descriptions = get_most_frequent_label(
        filter_sales_with_product(sales), ["stockcode"], "description"
    )
    return descriptions.withColumnsRenamed(GOLD_COLUMN_MAPPING)


def assign_product_ids(products: DataFrame, after: int = 0) -> DataFrame:
    """Assign sequential product IDs from `after + 1`, in lexicographic order of stock code."""
    products_with_ids = add_row_numbers(products, "product_id", ["stock_code"], after)
    return products_with_ids.select("product_id", "stock_code", "description")


def build_dim_product(sales: DataFrame) -> DataFrame:
    """Build the product dimension, with IDs starting at 1.

    Each stock code uses its most frequent description; codes without one are excluded.
    """
    return assign_product_ids(resolve_product_descriptions(sales))


def get_sale_dates(sales: DataFrame) -> DataFrame:
    """Return the distinct sale dates as `full_date`."""
    return (
        filter_dated_sales(sales).select(calendar_date().alias("full_date")).distinct()
    )


def assign_date_ids(
    dates: DataFrame, after: int = 0, first_by: tuple[str, ...] = ()
) -> DataFrame:
    """Build date dimension rows with sequential IDs from `after + 1`.

    There is at most one row per calendar day, so a single-partition window is safe.
    """
    row_number = (
        F.row_number().over(Window.orderBy(*first_by, "full_date")).cast("bigint")
    )
    date_id = (row_number + after).alias("date_id")
    return dates.select(date_id, "full_date", *calendar_parts("full_date"))


def dim_date(sales: DataFrame, run_date: date) -> DataFrame:
    """Build the date dimension, numbering sale dates in order, then `run_date` if it has no sales."""
    run_date_df = sales.sparkSession.range(1).select(lit(run_date).alias("full_date"))
    sale_dates = filter_dated_sales(sales).select(
        calendar_date().alias("full_date"), lit(False).alias("added")
    )
    grouped_dates = sale_dates.unionByName(
        run_date_df.withColumn("added", lit(True))
    ).groupBy("full_date")
    return assign_date_ids(
        grouped_dates.agg(F.min("added").alias("added")), first_by=("added",)
    )


def with_product_id(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add `product_id` by looking up each line's `stock_code`; unmatched lines get null."""
    product_lookup = LookupTable(
        products.select("stock_code", "product_id"), "stock_code", stored=True
    )
    return product_lookup.join(lines, "left")


def with_date_id(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Add `invoice_date_id` by looking up each line's `full_date`.

    The dimension has at most one row per calendar day, so it is safe to broadcast.
    """
    date_lookup = dates.select("full_date", col("date_id").alias("invoice_date_id"))
    return lines.join(broadcast(date_lookup), "full_date", "left")


def build_order_lines(
    sales: DataFrame, products: DataFrame, dates: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Replace each sale's stock code and date with surrogate keys; `passthrough_cols` come first."""
    lines_with_keys = with_date_id(
        with_product_id(build_gold_lines(sales, *passthrough_cols), products), dates
    )
    return lines_with_keys.select(*passthrough_cols, *ORDER_LINE_COLUMNS)


def fact_order_line(sales: DataFrame, run_date: date) -> DataFrame:
    """Build the order line fact table: one row per sale, with its dimension keys.

    IDs start at 1 and follow no particular order. `sales` must come directly from a Parquet scan.
    """
    products, dates, sales_with_ids = run_concurrently(
        sales.sparkSession,
        lambda: build_dim_product(sales),
        lambda: checkpoint(dim_date(sales, run_date)),
        lambda: add_row_numbers_to_scan(sales, "order_line_id"),
    )
    return build_order_lines(sales_with_ids, products, dates, "order_line_id")


def with_snapshot_id(df: DataFrame, dates: DataFrame, run_date: date) -> DataFrame:
    """Add the date dimension key of `run_date` to every row as `snapshot_date_id`."""
    run_date_df = dates.filter(col("full_date") == lit(run_date))
    return df.withColumn("snapshot_date_id", run_date_df.select("date_id").scalar())


def build_fact_rfm_customer(
    scores: DataFrame, dates: DataFrame, run_date: date
) -> DataFrame:
    """Build the RFM fact table, with IDs in customer ID order and `run_date` as the snapshot date."""
    scores_with_ids = add_row_numbers(scores, "rfm_id", ["customer_id"])
    return with_snapshot_id(scores_with_ids, dates, run_date).select(*RFM_FACT_COLUMNS)
