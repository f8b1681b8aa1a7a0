"""Customer purchase features up to a cutoff, with outcomes for the 90-day holdout after it.

The churn and spend models both use a BG/NBD model fitted to these features. It learns from
inter-purchase times and needs no labelled window, so it works with a sales history of any length.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, when

from tillhouse.functions.dates import calendar_date, days, timestamp_literal
from tillhouse.functions.money import decimal_sum, to_money
from tillhouse.plans.cleaning import filter_dated_sales
from tillhouse.scratch import checkpoint

HORIZON_DAYS = 90


def get_latest_sale_time(sales: DataFrame) -> datetime | None:
    """Return the timestamp of the latest sale, or None if there are no sales."""
    return sales.agg(F.max("invoicedate")).first()[0]


def build_customer_features(sales: DataFrame, holdout_days: int = 0) -> DataFrame:
    """Build and checkpoint features for customers known `holdout_days` before the latest sale.

    `repeats`, `last_day`, `age_days`, `silence` (seconds since the last purchase) and `past_spend`
    cover the period up to that cutoff. `next_visits` and `next_spend` cover the period after it.
    """
    cutoff = timestamp_literal(get_latest_sale_time(sales)) - days(holdout_days)
    is_past = col("is_past")
    first_visit, last_visit = (
        agg_func(when(is_past, col("time"))) for agg_func in (F.min, F.max)
    )
    # Split the day containing the cutoff in two, so that later sales don't leak into the features.
    return checkpoint(
        filter_dated_sales(sales)
        .groupBy(
            "customer_id",
            calendar_date(),
            (col("invoicedate") <= cutoff).alias("is_past"),
        )
        .agg(
            F.max("invoicedate").alias("time"),
            decimal_sum("total_price").alias("spend"),
        )
        .groupBy("customer_id")
        .agg(
            (count_if(is_past) - 1).alias("repeats"),
            datediff(last_visit, first_visit).alias("last_day"),
            datediff(cutoff, first_visit).alias("age_days"),
            (cutoff - last_visit).cast("decimal(20,6)").cast("double").alias("silence"),
            to_money(F.sum(when(is_past, col("spend")))).alias("past_spend"),
            count_if(~is_past).alias("next_visits"),
            to_money(F.sum(when(~is_past, col("spend")))).alias("next_spend"),
        )
        .filter("repeats >= 0")
    )
