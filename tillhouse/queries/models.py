"""Machine learning queries. Predictive models are evaluated on a holdout of the latest sales."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    alive,
    anomalies,
    attribution,
    churn,
    clusters,
    forecast,
    recommend,
    spend,
)
from tillhouse.queries.common import create_warehouse, read_lines, read_sales


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six groups by recency, frequency and spend."""
    return clusters.train_clusters(create_warehouse(spark), read_sales(spark, data_dir))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and label (no purchase in the last 90 days)."""
    return churn.train_churn(create_warehouse(spark), read_sales(spark, data_dir))


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend for the last 90 days."""
    return spend.train_spend(create_warehouse(spark), read_sales(spark, data_dir))


def customer_alive_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each customer is still active."""
    return alive.train_alive(create_warehouse(spark), read_sales(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products new to each customer and flag those bought in the last 90 days."""
    return recommend.backtest_recommendations(
        create_warehouse(spark), read_sales(spark, data_dir)
    )


def country_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual daily revenue per customer country for the last four weeks."""
    return forecast.backtest_revenue(
        create_warehouse(spark), read_sales(spark, data_dir)
    )


def unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect invoices that deviate from the customer's typical orders, most anomalous first."""
    return anomalies.detect_anomalous_invoices(read_sales(spark, data_dir))


def guest_invoice_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute invoices with lines missing a customer ID to the most likely customer."""
    return attribution.attribute_guest_invoices(read_lines(spark, data_dir))
