"""Segment-level analysis of scored customers and alternative scoring methods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    xxhash64,
)

from tillhouse.functions.money import to_decimal, decimal_sum, safe_divide, to_money
from tillhouse.functions.scores import rfm_segment
from tillhouse.operators.joins import LookupTable, lookup_join
from tillhouse.operators.ordering import (
    interpolate_quantile,
    compute_quantile_bounds,
    rank_rows,
)
from tillhouse.plans.reports import build_customer_rfm
from tillhouse.plans.rfm import (
    MEASURE_COLUMNS,
    assign_quintile,
    score_customers_by_group,
)
from tillhouse.scratch import checkpoint


def profile_segments(scores: DataFrame) -> DataFrame:
    """Compute each segment's size, revenue share, mean recency and frequency, and median spend."""
    segment_totals = scores.groupBy("segment").agg(
        count("*").alias("customers"),
        decimal_sum("monetary").alias("spend"),
        avg("recency").alias("avg_recency"),
        avg("frequency").alias("avg_frequency"),
    )
    median_bounds = compute_quantile_bounds(
        scores, ["segment"], ["monetary", "customer_id"], [1], parts=2
    )
    global_window = Window.partitionBy()
    return segment_totals.join(median_bounds, "segment").select(
        "segment",
        "customers",
        safe_divide("customers", F.sum("customers").over(global_window)).alias(
            "customer_share"
        ),
        to_money("spend").alias("revenue"),
        safe_divide("spend", F.sum("spend").over(global_window)).alias("revenue_share"),
        "avg_recency",
        "avg_frequency",
        interpolate_quantile("monetary").alias("median_monetary"),
    )


def score_rfm_by_country(measures: DataFrame, customers: DataFrame) -> DataFrame:
    """Score customers per country so the domestic market does not skew other markets' quintiles."""
    scored = score_customers_by_group(
        checkpoint(build_customer_rfm(measures, customers)), "country"
    )
    return scored.select(
        "customer_id", "country", *MEASURE_COLUMNS, "rfm_score", "segment"
    )


def compute_net_customer_value(scores: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each customer's spend net of returns and the segment based on that net spend."""
    refunds = returns.groupBy("customer_id").agg(
        (-decimal_sum("total_price")).alias("refund")
    )
    net_spend = to_decimal("monetary") - coalesce("refund", lit(0))
    customers = checkpoint(
        scores.join(refunds, "customer_id", "left").withColumn(
            "net_monetary", to_money(net_spend)
        )
    )
    rescored = customers.withColumn(
        "net_monetary_score", assign_quintile(customers, "net_monetary")
    )
    return rescored.select(
        "customer_id",
        "monetary",
        to_money("refund").alias("returned"),
        "net_monetary",
        "net_monetary_score",
        "segment",
        rfm_segment("recency_score", "frequency_score", "net_monetary_score").alias(
            "net_segment"
        ),
    )


def get_top_products_per_segment(
    lines: DataFrame, scores: DataFrame, products: DataFrame, top_n: int = 15
) -> DataFrame:
    """Return the `top_n` product descriptions by revenue in each segment.

    `lines` is the output of `build_gold_lines`. Distinct buyer counts are expensive, so they are
    computed in a second pass over the top products only.
    """
    group_cols = ["segment", "description"]
    segment_lookup = LookupTable(scores.select("customer_id", "segment"), "customer_id")
    products = checkpoint(products.select("stock_code", "description"))
    product_totals = (
        segment_lookup.join(lines)
        .groupBy("segment", "stock_code")
        .agg(F.sum("quantity").alias("units"), decimal_sum("line_total").alias("value"))
        .join(products, "stock_code")
        .groupBy(*group_cols)
        .agg(F.sum("units").alias("units"), to_money(F.sum("value")).alias("revenue"))
    )
    # Spark also applies the rank limit before the shuffle, so each task emits only its local top N.
    revenue_window = Window.partitionBy("segment").orderBy(
        desc("revenue"), "description"
    )
    ranked = product_totals.withColumn("rank", row_number().over(revenue_window))
    top_products = LookupTable(ranked.filter(col("rank") <= top_n), "description")

    top_product_lines = lookup_join(
        lines, top_products.join(products, "left_semi"), "stock_code"
    )
    grouped_buyers = segment_lookup.join(
        top_product_lines.select("customer_id", "description").distinct()
    ).groupBy(*group_cols)
    return top_products.table.join(
        grouped_buyers.agg(count("*").alias("buyers")), group_cols
    ).select("segment", "rank", "description", "units", "revenue", "buyers")


def assign_control_group(
    scores: DataFrame, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Flag `fraction` of each segment, rounded to the nearest customer, as `in_control`.

    Sampling uses a seeded hash of the customer ID, so it is independent of row order and
    partitioning, and most customers keep their assignment when it is rerun on newer data.
    """
    sampling_hash = xxhash64(lit(seed), "customer_id")
    ranked = rank_rows(
        scores.select("customer_id", "segment"),
        [sampling_hash, "customer_id"],
        ["segment"],
    )
    in_control = col("rank") <= F.round(col("group_size") * fraction)
    return ranked.select("customer_id", "segment", in_control.alias("in_control"))
