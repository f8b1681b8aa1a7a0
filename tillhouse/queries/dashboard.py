"""Dashboard reports computed directly from the invoice lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import reports, rfm, star
from tillhouse.queries.common import (
    RUN_DATE,
    build_customer_fact,
    read_sales,
    compute_rfm_scores,
    compute_rfm_scores_with_country,
)
from tillhouse.scratch import checkpoint
from tillhouse.session import run_concurrently


def customer_rfm(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each scored customer's RFM measures, scores, segment and country."""
    sales = read_sales(spark, data_dir)
    fact, customers = run_concurrently(
        spark,
        lambda: build_customer_fact(sales, run_date),
        lambda: checkpoint(star.build_dim_customer(sales)),
    )
    return reports.build_customer_rfm(fact, customers)


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs: customer count, revenue, mean spend and mean frequency."""
    return reports.compute_customer_kpis(rfm.rfm_measures(read_sales(spark, data_dir)))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment, largest segment first."""
    return reports.count_customers_by_segment(
        compute_rfm_scores(read_sales(spark, data_dir))
    )


def rfm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per customer for the recency-frequency scatter plot."""
    return reports.build_rfm_scatter_points(
        compute_rfm_scores_with_country(read_sales(spark, data_dir))
    )


def rfm_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the recency-frequency scatter plot into grid cells."""
    return reports.build_rfm_scatter_grid(
        compute_rfm_scores(read_sales(spark, data_dir))
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by spend."""
    return reports.top_customers(
        compute_rfm_scores_with_country(read_sales(spark, data_dir))
    )


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and orders by customer country."""
    sales = read_sales(spark, data_dir)
    return reports.aggregate_sales_by_country(
        star.build_gold_lines(sales), star.build_dim_customer(sales)
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 customer countries by revenue."""
    return reports.get_top_by_revenue(sales_by_country(spark, data_dir), "country")


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue by product description."""
    sales = read_sales(spark, data_dir)
    products = star.resolve_product_descriptions(sales)
    return reports.aggregate_sales_by_product(
        star.build_gold_lines(sales), products, key="stock_code"
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 product descriptions by revenue."""
    return reports.get_top_by_revenue(sales_by_product(spark, data_dir), "description")


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by calendar month, in chronological order."""
    return reports.aggregate_sales_by_month(
        star.build_gold_lines(read_sales(spark, data_dir))
    )
