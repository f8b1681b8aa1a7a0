"""Customer revenue concentration and spend outliers."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    sequence,
    size,
    stddev_pop,
    when,
)

from tillhouse.functions.money import to_decimal, safe_divide, to_money
from tillhouse.operators.ordering import rank_rows

# Relative floating-point tolerance, so that a spend exactly at a threshold doesn't exceed it.
THRESHOLD_TOLERANCE = 1e-12


def compute_revenue_concentration(customer_metrics: DataFrame) -> DataFrame:
    """Compute the cumulative revenue of the top 1, 2, ..., 100 percent of customers by spend."""
    customer_spend = customer_metrics.select(
        "customer_id", "monetary", to_decimal("monetary").alias("spend")
    )
    ranked = rank_rows(
        customer_spend, [desc("monetary"), "customer_id"], summing="spend"
    )
    # The range of percentages whose customer count, rounded up, equals this customer's rank.
    min_percent = expr("(rank - 1) * 100 div group_size + 1")
    max_percent = expr("rank * 100 div group_size")
    return ranked.filter(min_percent <= max_percent).select(
        explode(sequence(min_percent.cast("int"), max_percent.cast("int"))).alias(
            "top_percent"
        ),
        col("rank").alias("customers"),
        to_money("running").alias("revenue"),
        safe_divide("running", "total").alias("revenue_share"),
        col("monetary").alias("min_monetary"),
    )


def find_spend_outliers(
    customer_metrics: DataFrame, num_stddevs: float = 4.0
) -> DataFrame:
    """Flag customers who spend more than `num_stddevs` standard deviations above the mean.

    Very large accounts inflate both statistics and mask smaller outliers, so sigma clipping is
    repeated until it removes no more customers. The latest threshold alone determines who remains,
    so each iteration is a single aggregation over `customer_metrics` and the plan never grows.
    """
    spend = col("monetary")
    thresholds, upper_bound = [], math.inf
    while True:
        inliers = customer_metrics.filter(spend <= upper_bound)
        stats = inliers.agg(avg(spend) + num_stddevs * stddev_pop(spend), F.max(spend))
        threshold, max_spend = stats.first()
        if threshold is None or max_spend <= threshold * (1 + THRESHOLD_TOLERANCE):
            break
        thresholds.append(threshold)
        upper_bound = threshold * (1 + THRESHOLD_TOLERANCE)

    threshold_array = lit(thresholds).cast("array<double>")
    rounds_passed = size(
        F.filter(
            threshold_array,
            lambda threshold: spend <= threshold * (1 + THRESHOLD_TOLERANCE),
        )
    )
    return customer_metrics.select(
        "customer_id",
        "monetary",
        when(rounds_passed < len(thresholds), rounds_passed + 1).alias(
            "removed_in_round"
        ),
        get(threshold_array, rounds_passed).alias("round_limit"),
    )
