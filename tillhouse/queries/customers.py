"""Customer and segment analytics not covered by the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import publish
from tillhouse.plans import (
    affinity,
    cleaning,
    concentration,
    customers,
    rfm,
    segments,
    snapshots,
    star,
)
from tillhouse.plans.response import compute_response_by_score
from tillhouse.queries.common import (
    create_warehouse,
    read_lines,
    read_sales,
    compute_rfm_scores,
    compute_rfm_scores_with_country,
)


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an effective-dated history of each customer's country."""
    return customers.build_country_history(read_sales(spark, data_dir))


def export_segment_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each segment's customers to CSV and read the exported files back."""
    warehouse = create_warehouse(spark)
    publish.export_segment_lists(
        warehouse, compute_rfm_scores_with_country(read_sales(spark, data_dir))
    )
    return publish.read_segment_lists(warehouse)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each segment's size, revenue share and typical customer."""
    return segments.profile_segments(compute_rfm_scores(read_sales(spark, data_dir)))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer segment transitions between consecutive month-end snapshots."""
    history = snapshots.CustomerHistory(read_sales(spark, data_dir))
    return snapshots.compute_segment_migration(history.snapshots())


def segment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project segment sizes for current customers over the next twelve months."""
    return snapshots.project_segment_sizes(segment_migration(spark, data_dir))


def rfm_response_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers as of 90 days ago and report subsequent buyers and revenue per score."""
    return compute_response_by_score(read_sales(spark, data_dir))


def rfm_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers relative to others in the same country."""
    sales = read_sales(spark, data_dir)
    return segments.score_rfm_by_country(
        rfm.rfm_measures(sales), star.build_dim_customer(sales)
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments from approximate quintiles, avoiding a global sort."""
    scores = rfm.score_customers_approx(rfm.rfm_measures(read_sales(spark, data_dir)))
    return scores.select(
        "customer_id", *rfm.MEASURE_COLUMNS, *rfm.SCORE_COLUMNS, "segment"
    )


def net_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend net of returns and the segment it implies."""
    lines = read_lines(spark, data_dir)
    scores = compute_rfm_scores(cleaning.clean_transactions(lines))
    return segments.compute_net_customer_value(scores, cleaning.extract_returns(lines))


def campaign_control_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return all customers, flagging a random 10% of each segment as the control group."""
    return segments.assign_control_group(
        compute_rfm_scores(read_sales(spark, data_dir)), seed=seed
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for each monthly acquisition cohort."""
    return customers.compute_cohort_retention(read_sales(spark, data_dir))


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return customers.compute_monthly_customer_flow(read_sales(spark, data_dir))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat customers' purchase intervals and flag inactivity beyond their longest gap."""
    return customers.compute_purchase_intervals(read_sales(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share of the top 1% to 100% of customers."""
    return concentration.compute_revenue_concentration(
        rfm.rfm_measures(read_sales(spark, data_dir))
    )


def outlier_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with wholesale-level spend, including those masked by larger outliers."""
    return concentration.find_spend_outliers(
        rfm.rfm_measures(read_sales(spark, data_dir))
    )


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs with nearly identical product sets, such as duplicate accounts."""
    return affinity.find_similar_customers(read_sales(spark, data_dir))
