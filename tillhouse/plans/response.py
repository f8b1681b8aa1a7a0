"""Backtest how well historical RFM scores predict repeat purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.dates import days, timestamp_literal
from tillhouse.functions.money import decimal_sum, safe_divide, to_money
from tillhouse.plans import rfm


def compute_response_by_score(sales: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Score customers as of `horizon_days` before the latest sale and count subsequent buyers.

    Returns one row per `rfm_score` with the number of `customers`, the `buyers` among them, their
    `revenue` after the cutoff, the `response_rate` and its `lift` over the overall rate. The
    unpartitioned window processes at most 125 rows, one per score.
    """
    (latest_sale_time,) = sales.agg(F.max("invoicedate").cast("string")).first()
    is_historical = col("invoicedate") <= timestamp_literal(latest_sale_time) - days(
        horizon_days
    )
    scores = rfm.score_customers(
        rfm.rfm_measures(sales.filter(is_historical)), allow_ties=True
    )
    spend = decimal_sum("total_price").alias("spend")
    holdout_spend = sales.filter(~is_historical).groupBy("customer_id").agg(spend)
    overall_rate = safe_divide(
        *(F.sum(name).over(Window.partitionBy()) for name in ("buyers", "customers"))
    )
    return (
        scores.join(holdout_spend, "customer_id", "left")
        .groupBy("rfm_score", "segment")
        .agg(
            count("*").alias("customers"),
            count("spend").alias("buyers"),
            to_money(F.sum("spend")).alias("revenue"),
        )
        .withColumn("response_rate", safe_divide("buyers", "customers"))
        .withColumn("lift", safe_divide("response_rate", overall_rate))
    )
