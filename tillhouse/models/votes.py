"""Per-customer scoring of candidate products, without exploding to one row per candidate.

A candidate row has a `customer_id`, an array of encoded candidates (`offers`), and a line item
count (`lines`) that multiplies their weights. Rows are shuffled with their arrays intact, and each
task emits only the top-scoring products per customer.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.operators.joins import estimate_num_partitions
from tillhouse.session import register_module_by_value

register_module_by_value(__name__)

WEIGHT_RANGE = 1 << 20
PRODUCT_RANGE = 1 << 40
# Reserved weight that excludes a product because the customer has already purchased it.
PURCHASED_SENTINEL = WEIGHT_RANGE - 1
CANDIDATE_ROW_BYTES = 64
CANDIDATE_BYTES = 8
# Each task scores its candidate rows in buckets of about this size.
BUCKET_BYTES = 1024 * 1024


def encode_candidate(popularity: ColumnOrName, weight: Column | int = 0) -> Column:
    """Pack a product's rank and an integer `weight` (at most `PURCHASED_SENTINEL`) into a bigint."""
    return as_column(popularity).cast("bigint") * WEIGHT_RANGE + weight


def rank_unpurchased_products(
    candidates: DataFrame, size_bytes: int, top_k: int
) -> DataFrame:
    """Return each customer's `top_k` highest-scoring products with their `rank`.

    Products marked with `PURCHASED_SENTINEL` are excluded. `size_bytes` is the estimated size of
    `candidates`, and `parts` is the number of salt values for the row's customer. The salt is
    derived from the product, so each product's weights are still summed together and a large
    account cannot overload one task.
    """
    singleton_arrays = transform("offers", lambda candidate: array(candidate))
    chunks = when(col("parts") > 1, singleton_arrays).otherwise(array("offers"))
    salt = pmod(F.hash(expr(f"offers[0] div {WEIGHT_RANGE}")), col("parts"))
    num_partitions = estimate_num_partitions(candidates, size_bytes)
    bucket = pmod(
        xxhash64("customer_id", salt),
        lit(max(num_partitions, size_bytes // BUCKET_BYTES)),
    )
    customer_id_type = candidates.schema["customer_id"].dataType.simpleString()
    top_per_bucket = (
        candidates.withColumn("offers", explode(chunks))
        .select(bucket.alias("box"), "customer_id", "lines", "offers")
        .repartition(num_partitions, "box")
        .groupBy("box")
        .applyInArrow(
            lambda table: _score_bucket(table, top_k),
            f"customer_id {customer_id_type}, popularity bigint, votes bigint",
        )
    )
    # Spark also applies the rank limit before the shuffle.
    rank_window = Window.partitionBy("customer_id").orderBy(desc("votes"), "popularity")
    ranked = top_per_bucket.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= top_k).drop("votes")


def _score_bucket(candidates: pa.Table, top_k: int) -> pa.Table:
    customers = (
        candidates["customer_id"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
    )
    candidate_arrays = candidates["offers"].combine_chunks()
    lengths = candidate_arrays.value_lengths().to_numpy()
    products, weights = np.divmod(candidate_arrays.flatten().to_numpy(), WEIGHT_RANGE)
    customer_indices = np.repeat(customers.indices.to_numpy().astype(np.int64), lengths)
    keys, key_indices = np.unique(
        customer_indices * PRODUCT_RANGE + products, return_inverse=True
    )
    scores = np.zeros(len(keys), np.int64)
    np.add.at(
        scores,
        key_indices,
        np.repeat(candidates["lines"].to_numpy(), lengths) * weights,
    )

    purchased_indices = key_indices[weights == PURCHASED_SENTINEL]
    customer_indices, products = np.divmod(
        np.delete(keys, purchased_indices), PRODUCT_RANGE
    )
    scores = np.delete(scores, purchased_indices)
    # The sort is stable, so tied scores stay in popularity order.
    sort_order = np.lexsort((-scores, customer_indices))
    top_indices = sort_order[
        np.arange(len(customer_indices))
        - np.searchsorted(customer_indices, customer_indices)
        < top_k
    ]
    customer_ids = customers.dictionary.take(customer_indices[top_indices])
    return pa.table(
        {
            "customer_id": customer_ids,
            "popularity": products[top_indices],
            "votes": scores[top_indices],
        }
    )
