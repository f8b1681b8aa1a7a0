"""Product recommendations by item-to-item similarity (Deshpande and Karypis, 2004).

Two products are similar if they often co-occur on an invoice. Each line item a customer bought adds
to the scores of similar products, and tied or unscored products are ordered by popularity.
Customers are never scored against the whole catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sqrt,
)

from tillhouse.functions.dates import days, timestamp_literal
from tillhouse.models.habits import HORIZON_DAYS, get_latest_sale_time
from tillhouse.models.store import save_model_values
from tillhouse.models.votes import (
    CANDIDATE_ROW_BYTES,
    CANDIDATE_BYTES,
    PURCHASED_SENTINEL,
    WEIGHT_RANGE,
    rank_unpurchased_products,
    encode_candidate,
)
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.joins import LookupTable, get_shuffle_partitions
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.plans.affinity import build_basket_items
from tillhouse.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_to_parquet,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

QUALITY = "recommendation_quality"
MIN_SHARED_INVOICES = 3
# A product has at most (mean invoice length)/cosine^2 neighbours at or above this similarity.
MIN_COSINE = 0.1
RUN_LENGTH = 1_000


class Recommender:
    """Item-based recommender that suggests `count` unpurchased products per customer in `sales`.

    Products are identified internally by `popularity`, their rank by number of buyers. Two products
    are similar if they share at least `min_shared_invoices` invoices and have a cosine similarity
    of at least `min_cosine`. Lower thresholds increase the run time.
    """

    def __init__(
        self,
        sales: DataFrame,
        count: int = 10,
        min_shared_invoices: int = MIN_SHARED_INVOICES,
        min_cosine: float = MIN_COSINE,
    ):
        self._count = count
        _, pairs = run_concurrently(
            sales.sparkSession,
            lambda: self._learn_popularity(sales),
            lambda: find_frequent_pairs(build_basket_items(sales), min_shared_invoices),
        )
        cosine = col("together") / sqrt(col("count_a").cast("double") * col("count_b"))
        # Use fixed-point weights (millionths) so that scores don't depend on summation order.
        similar_pairs = pairs.filter(cosine >= min_cosine).withColumn(
            "weight", floor(cosine * 1e6)
        )
        self._similar = similar_pairs.selectExpr(
            "stack(2, item_a, item_b, item_b, item_a) AS (bought, stockcode)", "weight"
        )

    def recommend(self) -> DataFrame:
        """Return each customer's highest-scoring unpurchased stock codes with their `rank`."""
        purchased_markers = self._products.withColumns(
            {"bought": col("stockcode"), "weight": lit(PURCHASED_SENTINEL)}
        )
        candidate_pairs = self._ranks.join(self._similar).unionByName(
            purchased_markers, allowMissingColumns=True
        )
        product_candidates = candidate_pairs.groupBy(
            col("bought").alias("stockcode")
        ).agg(
            collect_list(encode_candidate("popularity", col("weight"))).alias("offers"),
            F.max("buyers").alias("buyers"),
        )
        row_bytes = CANDIDATE_ROW_BYTES + CANDIDATE_BYTES * size("offers")
        product_candidates, metrics = checkpoint_with_metrics(
            product_candidates, size=F.sum(col("buyers") * row_bytes)
        )
        product_candidates = LookupTable(
            product_candidates.drop("buyers"), "stockcode", stored=True, large=True
        )
        fallback = self._popular.groupBy("customer_id").agg(
            lit(0).alias("lines"),
            collect_list(encode_candidate("popularity")).alias("offers"),
        )
        candidates = product_candidates.join(
            self._with_parts(self._purchases), skewed_as=self._purchases
        )
        candidates = candidates.drop("stockcode").unionByName(
            self._with_parts(fallback)
        )
        size_bytes = (metrics["size"] or 0) + self._customers * (
            CANDIDATE_ROW_BYTES + CANDIDATE_BYTES * self._count
        )
        return self._named(
            rank_unpurchased_products(candidates, size_bytes, self._count)
        )

    def best_sellers(self) -> DataFrame:
        """Return the baseline: each customer's unpurchased stock codes with the most buyers."""
        return self._named(self._popular)

    def _learn_popularity(self, sales: DataFrame) -> None:
        purchases = sales.filter("stockcode IS NOT NULL").groupBy(
            "customer_id", "stockcode"
        )
        self._purchases = materialize_to_parquet(
            purchases.agg(F.count("*").alias("lines"))
        )
        buyer_counts = self._purchases.groupBy("stockcode").agg(
            F.count("*").alias("buyers")
        )
        self._products = add_row_numbers(
            buyer_counts, "popularity", [desc("buyers"), "stockcode"]
        )
        self._ranks = LookupTable(
            self._products.drop("buyers"), "stockcode", stored=True
        )
        self._codes = LookupTable(
            self._products.drop("buyers"), "popularity", stored=True
        )

        product_counts = self._purchases.groupBy("customer_id").count()
        product_counts, metrics = checkpoint_with_metrics(
            product_counts, customers=F.count("*"), bought=F.sum("count")
        )
        salt_counts = product_counts.select(
            "customer_id", ceil(col("count") / RUN_LENGTH).alias("parts")
        )
        self._large_accounts = LookupTable(
            salt_counts.filter("parts > 1"), "customer_id", stored=True
        )
        self._customers = metrics["customers"]

        # If a customer bought n products, at least `count` of the top n + `count` are unpurchased.
        rank_limits = product_counts.withColumn("reach", col("count") + self._count)
        rank_ranges = rank_limits.withColumn(
            "start", expr(f"explode(sequence(1L, reach, {RUN_LENGTH}L))")
        )
        rank_ranges = self._with_parts(rank_ranges).repartition(
            get_shuffle_partitions(rank_ranges), "customer_id", "start"
        )
        range_end = least(col("start") + RUN_LENGTH - 1, "reach")
        encoded_range = sequence(
            encode_candidate("start"),
            encode_candidate(range_end),
            lit(WEIGHT_RANGE).cast("bigint"),
        )
        ranked_purchases = self._ranks.join(
            self._with_parts(self._purchases), skewed_as=self._purchases
        )
        purchases_in_range = ranked_purchases.filter(
            col("popularity") <= col("parts") * RUN_LENGTH + self._count
        )
        customer_cols = ["customer_id", "parts", lit(0).alias("lines")]
        candidates = rank_ranges.select(
            *customer_cols, encoded_range.alias("offers")
        ).unionByName(
            purchases_in_range.select(
                *customer_cols,
                array(encode_candidate("popularity", PURCHASED_SENTINEL)).alias(
                    "offers"
                ),
            )
        )
        size_bytes = (metrics["bought"] or 0) * (
            CANDIDATE_ROW_BYTES + 2 * CANDIDATE_BYTES
        )
        self._popular = checkpoint(
            rank_unpurchased_products(candidates, size_bytes, self._count)
        )

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        return self._large_accounts.join(rows, "left").fillna({"parts": 1})

    def _named(self, recommendations: DataFrame) -> DataFrame:
        return self._codes.join(recommendations).selectExpr(
            "customer_id", "rank", "stockcode AS stock_code"
        )


def backtest_recommendations(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Hold out the last 90 days and flag recommendations purchased in them as `bought_later`.

    Saves the hit counts of the model and of the best-seller baseline.
    """
    sales = sales.filter("invoicedate IS NOT NULL AND stockcode IS NOT NULL")
    is_training = col("invoicedate") <= timestamp_literal(
        get_latest_sale_time(sales)
    ) - days(HORIZON_DAYS)
    holdout = sales.filter(~is_training).selectExpr(
        "customer_id", "stockcode AS stock_code", "1 AS hit"
    )
    model, holdout = run_concurrently(
        warehouse.spark,
        lambda: Recommender(sales.filter(is_training)),
        lambda: checkpoint(holdout.distinct()),
    )

    def flag_hits(recommendations: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        joined = recommendations.join(holdout, ["customer_id", "stock_code"], "left")
        flagged = joined.select(
            *recommendations.columns, isnotnull("hit").alias("bought_later")
        )
        return checkpoint_with_metrics(flagged, hits=count_if("bought_later"))

    (backtest_df, model_metrics), (_, baseline_metrics) = run_concurrently(
        warehouse.spark,
        lambda: flag_hits(model.recommend()),
        lambda: flag_hits(model.best_sellers()),
    )
    save_model_values(
        warehouse,
        QUALITY,
        {"hits": model_metrics["hits"], "baseline_hits": baseline_metrics["hits"]},
    )
    return backtest_df
