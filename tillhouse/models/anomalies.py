"""Detect invoices that are outliers for their customer, e.g. due to a misplaced decimal point."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    expm1,
    greatest,
    inline,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    var_pop,
    when,
)

from tillhouse.functions.money import safe_divide
from tillhouse.operators.joins import LookupTable, lookup_join
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.plans.products import compute_median_prices
from tillhouse.plans.trends import aggregate_baskets
from tillhouse.scratch import checkpoint, materialize_to_parquet

FEATURES = ("value", "units", "products", "unit_price")
# Prior weights of the population mean and variance, as pseudo-counts of customer orders.
MEAN_PRIOR_ORDERS = 1
VARIANCE_PRIOR_ORDERS = 10
MIN_VARIANCE = 1e-4
# Chosen so that a line at three times the product's median price has a z-score of 3.
LOG_PRICE_STDDEV = math.log(3) / 3


def detect_anomalous_invoices(sales: DataFrame, min_score: float = 3.0) -> DataFrame:
    """Return invoices with an absolute z-score of at least `min_score`, ranked highest first.

    The features are the log-transformed value, units, product count and mean unit price. Each is
    compared with a leave-one-out customer baseline, so an outlier cannot inflate its own baseline.
    Estimates for customers with few invoices are shrunk towards the population. The highest line
    markup over the product's median price is also scored, as a long invoice cannot dilute it.

    `score` is the largest deviation and `reason` identifies its source. `usual_value` is the
    customer's baseline order value.
    """
    priced_sales = lookup_join(sales, compute_median_prices(sales), "stockcode", "left")
    markup = F.max(log("price") - log("usual_price")).alias("markup")
    orders = materialize_to_parquet(
        aggregate_baskets(priced_sales, markup).withColumn(
            "unit_price", safe_divide("value", "units")
        )
    )
    customer_stats = LookupTable(
        orders.groupBy("customer_id").agg(
            count("*").alias("orders"),
            *(avg(log1p(feature)).alias(f"mean_{feature}") for feature in FEATURES),
            *(
                var_pop(log1p(feature)).alias(f"variance_{feature}")
                for feature in FEATURES
            ),
        ),
        "customer_id",
    )
    population_stats = customer_stats.table.agg(
        *map(_population_stats, FEATURES)
    ).first()
    baselines = {
        feature: _estimate_baseline(feature, *population_stats[feature])
        for feature in FEATURES
    }
    scores = [
        _score_deviation(feature, *baseline) for feature, baseline in baselines.items()
    ]
    scores.append(
        _build_score_struct(col("markup") / LOG_PRICE_STDDEV, lit("high_line_price"))
    )
    scored_orders = customer_stats.join(orders).select(
        "customer_id",
        "invoice",
        "invoicedate",
        "value",
        F.round(expm1(baselines["value"][0]), 2).alias("usual_value"),
        inline(array(greatest(*scores))),
    )
    anomalies = checkpoint(scored_orders.filter(col("score") >= min_score))
    ranked_anomalies = add_row_numbers(
        anomalies, "rank", [desc("score"), "customer_id", "invoice"]
    )
    return ranked_anomalies.select("rank", *anomalies.columns)


def _population_stats(feature: str) -> Column:
    """Aggregate a feature's population mean and its within- and between-customer variances."""
    order_count = col("orders")
    within_var = safe_divide(
        F.sum(col(f"variance_{feature}") * order_count), F.sum(order_count - 1)
    )
    between_var = var_pop(f"mean_{feature}")
    min_var = lit(MIN_VARIANCE)
    mean = coalesce(avg(f"mean_{feature}"), lit(0.0))
    return array(
        mean, greatest(within_var, min_var), greatest(between_var, min_var)
    ).alias(feature)


def _estimate_baseline(
    feature: str, prior_mean: float, within_var: float, between_var: float
) -> tuple[Column, Column]:
    """Estimate an invoice's predictive mean and variance from the customer's other invoices."""
    x = log1p(feature)
    customer_mean = col(f"mean_{feature}")
    order_count = col("orders")
    other_count = order_count - 1
    var_contribution = (x - customer_mean) ** 2 / greatest(other_count, lit(1))
    sum_of_squares = greatest(
        order_count * (col(f"variance_{feature}") - var_contribution), lit(0.0)
    )
    degrees_of_freedom = greatest(other_count - 1, lit(0)) + VARIANCE_PRIOR_ORDERS
    variance = (
        sum_of_squares + VARIANCE_PRIOR_ORDERS * within_var
    ) / degrees_of_freedom
    effective_count = other_count + MEAN_PRIOR_ORDERS
    expected = (
        customer_mean * order_count - x + MEAN_PRIOR_ORDERS * prior_mean
    ) / effective_count
    return expected, variance + between_var / effective_count


def _score_deviation(feature: str, expected: Column, variance: Column) -> Column:
    z_score = (log1p(feature) - expected) / sqrt(variance)
    reason = when(z_score > 0, f"high_{feature}").otherwise(f"low_{feature}")
    return _build_score_struct(F.abs(z_score), reason)


def _build_score_struct(z_score: Column, reason: Column) -> Column:
    return struct(F.round(z_score, 4).alias("score"), reason.alias("reason"))
