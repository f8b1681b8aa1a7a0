"""Sales, product and returns analytics not covered by the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import history
from tillhouse.plans import (
    affinity,
    cleaning,
    products,
    returns,
    segments,
    star,
    trends,
)
from tillhouse.queries.common import (
    create_warehouse,
    read_lines,
    read_sales,
    compute_rfm_scores,
    compute_rfm_scores_with_country,
)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over time, customer country and segment."""
    sales = read_sales(spark, data_dir)
    return trends.build_sales_cube(sales, compute_rfm_scores_with_country(sales))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue, rolling totals, active customers and prior-year revenue."""
    return trends.compute_daily_sales_trend(read_sales(spark, data_dir))


def basket_stats_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-order basket statistics by month: mean, median and 90th percentile."""
    return trends.compute_basket_stats_by_month(read_sales(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and orders from sketches, by country and month, year or all time."""
    warehouse = create_warehouse(spark)
    history.store_buyer_sketches(warehouse, read_sales(spark, data_dir))
    return trends.estimate_distinct_buyers(warehouse.read(history.BUYER_SKETCHES))


def top_products_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products by revenue in each customer segment."""
    sales = read_sales(spark, data_dir)
    return segments.get_top_products_per_segment(
        star.build_gold_lines(sales),
        compute_rfm_scores(sales),
        star.resolve_product_descriptions(sales),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stock codes by revenue and assign ABC classes."""
    return products.assign_abc_classes(read_sales(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes on at least 0.2% of lines, with count error within 0.04% of all lines."""
    return products.best_sellers(read_sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose unit price is an outlier for the product."""
    return products.find_price_outliers(read_sales(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes linked by shared descriptions so that relisted products count as one."""
    return products.build_product_families(read_sales(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur on at least three invoices, with confidence and lift."""
    return affinity.find_product_pairs(read_sales(spark, data_dir))


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products ordered together."""
    return affinity.find_frequent_bundles(read_sales(spark, data_dir))


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to its most likely original sale."""
    lines = read_lines(spark, data_dir)
    return returns.match_returns_to_sales(
        cleaning.extract_returns(lines), cleaning.clean_transactions(lines)
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates per stock code."""
    return returns.compute_product_return_rates(read_lines(spark, data_dir))
