"""Report datasets for the customer and sales dashboard.

Order lines are pre-aggregated by dimension key before joining to dimensions, so each join
processes one row per product, day or invoice instead of one per line.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    expr,
    least,
    month,
    pmod,
    quarter,
    struct,
    year,
)

from tillhouse.functions.dates import month_start, period_label
from tillhouse.functions.money import decimal_sum, money_sum, safe_divide, to_money
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.rfm import MEASURE_COLUMNS

RECENCY_BIN_DAYS = 30
WIDE_COLUMNS = (
    "invoice_no",
    "customer_id",
    "country",
    "stock_code",
    "description",
    "full_date",
    "year",
    "quarter",
    "month",
    "quantity",
    "unit_price",
    "line_total",
)


def build_customer_rfm(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Append the customer's `country` to a DataFrame with one row per customer."""
    return scores.join(customers, "customer_id").select(*scores.columns, "country")


def compute_customer_kpis(measures: DataFrame) -> DataFrame:
    """Compute the summary KPIs. Both averages are per customer, not per order."""
    customer_count = count("*")
    revenue = money_sum("monetary")
    return measures.agg(
        customer_count.alias("customers"),
        revenue.alias("total_revenue"),
        safe_divide(revenue, customer_count).alias("avg_monetary"),
        safe_divide(F.sum("frequency"), customer_count).alias("avg_frequency"),
    )


def count_customers_by_segment(scores: DataFrame) -> DataFrame:
    """Count customers per segment, sorted by count in descending order."""
    return scores.groupBy("segment").count().orderBy(desc("count"), "segment")


def build_rfm_scatter_points(customer_rfm: DataFrame) -> DataFrame:
    """Return one recency-frequency scatter plot point per row of `build_customer_rfm` output."""
    return customer_rfm.select(
        *MEASURE_COLUMNS, "segment", "customer_id", "rfm_score", "country"
    )


def build_rfm_scatter_grid(scores: DataFrame) -> DataFrame:
    """Bin the recency-frequency scatter plot so it scales to any number of customers.

    Recency uses 30-day bins and frequency uses power-of-two bins.
    """
    recency = col("recency")
    frequency = col("frequency")
    highest_bit = expr("shiftleft(1L, length(bin(frequency)) - 1)")
    top_customer = F.min(struct(-col("monetary"), "customer_id"))
    return scores.groupBy(
        "segment",
        (recency - pmod(recency, RECENCY_BIN_DAYS)).alias("recency_from"),
        least(highest_bit, frequency).alias("frequency_from"),
    ).agg(
        count("*").alias("customers"),
        money_sum("monetary").alias("monetary"),
        top_customer["customer_id"].alias("top_customer_id"),
    )


def top_customers(customer_rfm: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` customers by spend from `build_customer_rfm` output."""
    report = customer_rfm.select(
        "customer_id", "country", *MEASURE_COLUMNS, "rfm_score", "segment"
    )
    return report.orderBy(desc("monetary"), "customer_id").limit(top_n)


def aggregate_sales_by_country(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate revenue and distinct invoices by the customer's country rather than the line's."""
    invoice_totals = lines.groupBy("customer_id", "invoice_no").agg(
        decimal_sum("line_total").alias("value")
    )
    return (
        lookup_join(invoice_totals, customers, "customer_id", skewed_as=lines)
        .groupBy("country")
        .agg(
            to_money(F.sum("value")).alias("revenue"),
            count_distinct("invoice_no").alias("orders"),
        )
    )


def aggregate_sales_by_product(
    lines: DataFrame, products: DataFrame, key: str = "product_id"
) -> DataFrame:
    """Aggregate units and revenue by product description, merging stock codes that share one."""
    product_totals = lines.groupBy(key).agg(
        F.sum("quantity").alias("units"), decimal_sum("line_total").alias("value")
    )
    return (
        product_totals.join(products, key)
        .groupBy("description")
        .agg(F.sum("units").alias("units"), to_money(F.sum("value")).alias("revenue"))
    )


def get_top_by_revenue(report: DataFrame, label_col: str, top_n: int = 15) -> DataFrame:
    """Return the `top_n` rows by revenue, breaking ties by `label_col` ascending, nulls last."""
    return report.orderBy(desc("revenue"), asc_nulls_last(label_col)).limit(top_n)


def aggregate_sales_by_month(lines: DataFrame) -> DataFrame:
    """Aggregate revenue by `full_date` month in date order, omitting months without sales."""
    lines_by_month = lines.filter("full_date IS NOT NULL").groupBy(
        month_start("full_date").alias("start")
    )
    return (
        lines_by_month.agg(money_sum("line_total").alias("revenue"))
        .select(
            year("start").alias("year"),
            month("start").alias("month"),
            "revenue",
            period_label("start").alias("period"),
        )
        .orderBy("year", "month")
    )


def join_customer_dim(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Join lines to the customer dimension to add the customer's country."""
    return lookup_join(lines, customers, "customer_id")


def join_product_dim(
    lines: DataFrame, products: DataFrame, key: str = "product_id"
) -> DataFrame:
    """Join lines to the product dimension, dropping lines with no matching product."""
    return lookup_join(lines, products, key)


def join_date_dim(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Join fact lines to the date dimension, dropping undated lines.

    The dimension has at most one row per calendar day, so it is safe to broadcast.
    """
    invoice_dates = dates.withColumnRenamed("date_id", "invoice_date_id")
    return lines.join(broadcast(invoice_dates), "invoice_date_id")


def build_order_lines_wide(
    lines: DataFrame, customers: DataFrame, products: DataFrame, key: str = "product_id"
) -> DataFrame:
    """Build a denormalized table of the lines that have a `full_date` and a matching product."""
    dated_lines = lines.filter("full_date IS NOT NULL").withColumns(
        {date_fn.__name__: date_fn("full_date") for date_fn in (year, quarter, month)}
    )
    wide_lines = join_product_dim(
        join_customer_dim(dated_lines, customers), products, key
    )
    return wide_lines.select(*WIDE_COLUMNS)
