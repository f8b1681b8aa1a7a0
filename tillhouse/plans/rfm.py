"""Compute recency, frequency and monetary (RFM) measures and score customers by quintile."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.errors import TiedQuintilesError
from tillhouse.functions.dates import days, elapsed_days, timestamp_literal
from tillhouse.functions.money import decimal_sum, to_money
from tillhouse.functions.scores import quantile_bucket, rfm_code, rfm_segment
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import (
    compute_exact_quantiles,
    interpolate_quantile,
    compute_quantile_bounds,
)
from tillhouse.scratch import checkpoint_with_metrics

MEASURE_COLUMNS = ("recency", "frequency", "monetary")
SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score")
NUM_QUANTILES = 5
ALL_EDGES = range(NUM_QUANTILES + 1)
INNER_EDGES = range(1, NUM_QUANTILES)


def reference_time(latest_sale_time: Column) -> Column:
    """Return the reference timestamp for recency: 24 hours after the latest sale."""
    return latest_sale_time + days(1)


def compute_invoice_totals(sales: DataFrame) -> DataFrame:
    """Compute `last_purchase` and decimal `spend` per customer and invoice, keeping null invoices."""
    return sales.groupBy("customer_id", "invoice").agg(
        F.max("invoicedate").alias("last_purchase"),
        decimal_sum("total_price").alias("spend"),
    )


def compute_customer_totals(invoice_totals: DataFrame) -> DataFrame:
    """Aggregate `invoice_totals` into `last_purchase`, `frequency` and `spend` per customer."""
    return invoice_totals.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        count("invoice").alias("frequency"),
        F.sum("spend").alias("spend"),
    )


def compute_measures_from_totals(customer_totals: DataFrame) -> DataFrame:
    """Compute checkpointed RFM measures for each customer in `customer_totals` with a dated sale."""
    dated_totals, metrics = checkpoint_with_metrics(
        customer_totals.filter("last_purchase IS NOT NULL").select(
            "customer_id",
            "last_purchase",
            "frequency",
            to_money("spend").alias("monetary"),
        ),
        latest=F.max("last_purchase").cast("string"),
    )
    recency = elapsed_days(
        "last_purchase", reference_time(timestamp_literal(metrics["latest"]))
    )
    return dated_totals.withColumn("recency", recency).select(
        "customer_id", "last_purchase", *MEASURE_COLUMNS
    )


def rfm_measures(sales: DataFrame) -> DataFrame:
    """Compute days since the last purchase, distinct invoice count and total spend per customer.

    Customers with no dated sale are excluded. For all other customers, undated sales are included.
    """
    return compute_measures_from_totals(
        compute_customer_totals(compute_invoice_totals(sales))
    )


def score_customers(measures: DataFrame, allow_ties: bool = False) -> DataFrame:
    """Add the R, F and M scores, `rfm_score` and `segment` using exact quintiles of all customers.

    Frequency ties are broken by customer ID. Unless `allow_ties` is set, duplicate recency or
    monetary edges raise `TiedQuintilesError`, because five buckets cannot be formed.
    """
    discrete_cols = ("recency", "frequency")
    edges = compute_exact_quantiles(
        measures,
        MEASURE_COLUMNS,
        "customer_id",
        NUM_QUANTILES,
        discrete_cols,
        keyless=["recency"],
    )
    for measure in () if allow_ties else ("recency", "monetary"):
        for edge_index, (lower, upper) in enumerate(pairwise(edges[measure])):
            if lower.low.value == upper.high.value:
                raise TiedQuintilesError(
                    f"quintile edges {edge_index} and {edge_index + 1} of {measure} coincide at "
                    f"{upper.high.value}: there are too few customers, or too many with that "
                    "value, to score them from 1 to 5"
                )
    cut_points = {
        measure: [tuple(map(lit, edge.low)) for edge in edges[measure][1:-1]]
        for measure in MEASURE_COLUMNS
    }
    return _with_scores(measures, _assign_exact_buckets(cut_points))


def score_customers_by_group(measures: DataFrame, group_col: str) -> DataFrame:
    """Score like `score_customers`, but within each `group_col` value, allowing duplicate edges."""
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct(group_col).alias("_group")
    inner_edge_aggs = (
        sort_array(collect_list(when(col("measure") == measure, col("low")))).alias(
            measure
        )
        for measure in MEASURE_COLUMNS
    )
    group_edges = _compute_quintile_bounds(measures, INNER_EDGES, [group_col]).groupBy(
        join_key
    )
    group_edges = group_edges.agg(struct(*inner_edge_aggs).alias("_cuts"))
    cut_points = {
        measure: [
            (
                expr(f"_cuts.{measure}[{index}].value"),
                expr(f"_cuts.{measure}[{index}].customer_id"),
            )
            for index in range(len(INNER_EDGES))
        ]
        for measure in MEASURE_COLUMNS
    }
    measures_with_edges = lookup_join(
        measures.select("*", join_key), group_edges, "_group"
    )
    return _with_scores(measures_with_edges, _assign_exact_buckets(cut_points)).drop(
        "_group", "_cuts"
    )


def score_customers_approx(
    measures: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Score customers using approximate quintiles, computed in one pass without a sort.

    Frequency is bucketed by value alone, with no tie-breaking.
    """
    probabilities = [edge_index / NUM_QUANTILES for edge_index in INNER_EDGES]
    approx_edges = measures.approxQuantile(
        list(MEASURE_COLUMNS), probabilities, relative_error
    )
    buckets = {
        measure: quantile_bucket(measure, map(lit, edges))
        for measure, edges in zip(MEASURE_COLUMNS, approx_edges, strict=True)
    }
    return _with_scores(measures, buckets)


def assign_quintile(customers: DataFrame, measure: str) -> Column:
    """Return the exact quintile (1 to 5) of any per-customer measure, allowing duplicate edges."""
    edges = compute_exact_quantiles(customers, [measure], "customer_id", NUM_QUANTILES)[
        measure
    ]
    return quantile_bucket(measure, (lit(edge.low.value) for edge in edges[1:-1]))


def compute_quintile_edges(measures: DataFrame) -> DataFrame:
    """Compute the six exact quintile edges per measure, flagging any equal to the previous edge."""
    previous_low = lag("low.value").over(Window.partitionBy("measure").orderBy("step"))
    return _compute_quintile_bounds(measures, ALL_EDGES).select(
        "measure",
        col("step").alias("edge_no"),
        interpolate_quantile("value").alias("edge"),
        previous_low.eqNullSafe(col("high.value")).alias("repeated"),
    )


def _compute_quintile_bounds(
    measures: DataFrame, edge_indices: Sequence[int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find the customers bounding each quintile edge, using one sort for all three measures."""
    unpivoted = measures.unpivot(
        [*group_cols, "customer_id"], list(MEASURE_COLUMNS), "measure", "value"
    )
    return compute_quantile_bounds(
        unpivoted,
        [*group_cols, "measure"],
        ["value", "customer_id"],
        edge_indices,
        NUM_QUANTILES,
    )


def _assign_exact_buckets(
    cut_points: Mapping[str, Sequence[tuple[Column, Column]]],
) -> dict[str, Column]:
    """Build a bucket expression for each measure from its cut points.

    A cut point is the value and ID of the customer at or just below an inner edge. No other
    customer lies between the cut point and the edge, so no interpolation is needed.
    """
    # Frequency ties are ordered by customer ID, so lower the edge by 1 for IDs above the boundary.
    frequency_edges = (
        value - (col("customer_id") > boundary_id).cast("int")
        for value, boundary_id in cut_points["frequency"]
    )
    return {
        "recency": quantile_bucket(
            "recency", (value for value, _ in cut_points["recency"])
        ),
        "frequency": quantile_bucket("frequency", frequency_edges),
        "monetary": quantile_bucket(
            "monetary", (value for value, _ in cut_points["monetary"])
        ),
    }


def _with_scores(measures: DataFrame, buckets: Mapping[str, Column]) -> DataFrame:
    scored = measures.withColumns(
        {
            "recency_score": NUM_QUANTILES + 1 - buckets["recency"],
            "frequency_score": buckets["frequency"],
            "monetary_score": buckets["monetary"],
        }
    )
    return scored.withColumns(
        {"rfm_score": rfm_code(*SCORE_COLUMNS), "segment": rfm_segment(*SCORE_COLUMNS)}
    )
