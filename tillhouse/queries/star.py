"""Queries that build each star schema table independently."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import cleaning, reports, rfm, star
from tillhouse.queries.common import (
    RUN_DATE,
    build_customer_fact,
    read_sales,
    compute_rfm_scores,
)
from tillhouse.sources.inputs import read_input


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension using each customer's most frequent country."""
    return star.build_dim_customer(read_sales(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each described stock code with its most frequent description and a consecutive ID."""
    return star.build_dim_product(read_sales(spark, data_dir))


def dim_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the date dimension from the distinct sale dates, adding the run date if missing."""
    return star.dim_date(read_sales(spark, data_dir), run_date)


def fact_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table with a unique ID, product key and date key per sale."""
    return star.fact_order_line(read_sales(spark, data_dir), RUN_DATE)


def rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's last purchase, recency, frequency and monetary value."""
    return rfm.rfm_measures(read_sales(spark, data_dir))


def fact_rfm_customer(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score every customer from 1 to 5 on each RFM measure and assign one of six segments."""
    return build_customer_fact(read_sales(spark, data_dir), run_date)


def rfm_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quintile edges for each RFM measure and identify duplicate edges."""
    return rfm.compute_quintile_edges(rfm_measures(spark, data_dir))


def order_lines_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize order lines with customer, product and date attributes."""
    sales = read_sales(spark, data_dir)
    return reports.build_order_lines_wide(
        star.build_gold_lines(sales),
        star.build_dim_customer(sales),
        star.resolve_product_descriptions(sales),
        "stock_code",
    )


def rfm_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer RFM scores and segments from an external `orders` table."""
    lines = cleaning.convert_orders_to_lines(
        read_input(spark, data_dir, "orders"),
        invoice="o_orderkey",
        customer="o_custkey",
        time="o_orderdate",
        amount="o_totalprice",
    )
    scores = compute_rfm_scores(cleaning.clean_transactions(lines))
    return scores.select("customer_id", *rfm.MEASURE_COLUMNS, "rfm_score", "segment")
