"""Frequent item pair mining, without exploding baskets to one row per pair.

Uses the "stripes" pattern (Lin and Dyer, 2010): each item is emitted with an array of the more
frequent items in the same basket. The task that receives an item's stripes counts co-occurrences
and emits only the partners that can reach the minimum support.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.joins import (
    LookupTable,
    lookup_join,
    get_shuffle_partitions,
    estimate_num_partitions,
    tiled_join,
)
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.scratch import checkpoint, checkpoint_with_metrics
from tillhouse.session import register_module_by_value, run_concurrently

register_module_by_value(__name__)

# A basket with more items than this is never collected into one row.
LONG_BASKET_THRESHOLD = 1_024
# An item in more baskets than this is salted to spread its counting across tasks.
BASKETS_PER_PART = 50_000
MAX_DEFERRED_BASKETS = 16
ID_BITS = 40
STRIPE_BYTES = 64
PARTNER_BYTES = 8


def find_frequent_pairs(
    basket_items: DataFrame,
    min_count: int,
    long_basket: int = LONG_BASKET_THRESHOLD,
    baskets_per_part: int = BASKETS_PER_PART,
) -> DataFrame:
    """Return all pairs `item_a` < `item_b` that co-occur in at least `min_count` baskets.

    `basket_items` has one row per distinct `basket` and `item`, and is read several times. The
    result has the pair's basket count as `together`, and each item's as `count_a` and `count_b`.

    Long baskets are prefix-filtered: each item defers up to `min_count` - 1 of its longest baskets
    (`spared`), and a basket generates no pair for two items that both defer it. A frequent pair
    still co-occurs in some other basket, and its count is made exact by adding the baskets that
    both items deferred. The very longest baskets are deferred by all their items, so their cost is
    linear.
    """
    item_counts = basket_items.groupBy("item").count().filter(col("count") >= min_count)
    items, (long_basket_sizes, stripe_bytes) = run_concurrently(
        basket_items.sparkSession,
        lambda: add_row_numbers(item_counts, "id", ["count", "item"]),
        lambda: _measure_baskets(basket_items, long_basket),
    )
    if long_basket_sizes.is_empty:
        items = items.withColumn("spared", array())
    else:
        long_basket_items = lookup_join(
            long_basket_sizes.join(basket_items), items, "item", "left_semi"
        )
        long_basket_items = checkpoint(long_basket_items)
        deferred = LookupTable(
            _find_longest_baskets(
                long_basket_items, min(min_count - 1, MAX_DEFERRED_BASKETS)
            ),
            "item",
        )
        is_deferred = coalesce(array_contains("spared", col("basket")), lit(False))
        long_basket_items = (
            deferred.join(long_basket_items, "left")
            .withColumn("spares", is_deferred)
            .drop("spared")
        )
        items = items.join(deferred.table, "item", "left")
        items = items.withColumn("spared", coalesce("spared", array()))

    # A partner is emitted once its count reaches `needed`. Salted items have only partial counts in
    # each task, so all their partners must be emitted.
    num_salts = ceil(col("count") / baskets_per_part).cast("int")
    emit_threshold = when(num_salts > 1, 1).otherwise(min_count - F.size("spared"))
    lookup_cols = [
        "item",
        "id",
        emit_threshold.alias("needed"),
        num_salts.alias("parts"),
    ]
    item_lookup = LookupTable(items.select(*lookup_cols), "item")
    stripes = _build_short_basket_stripes(
        item_lookup.join(long_basket_sizes.join(basket_items, "left_anti"))
    )
    if not long_basket_sizes.is_empty:
        stripes = stripes.unionByName(
            _build_long_basket_stripes(item_lookup.join(long_basket_items), long_basket)
        )
    pairs = _resolve_item_pairs(_aggregate_stripes(stripes, stripe_bytes), items)
    return pairs.filter(col("together") >= min_count)


def _measure_baskets(
    basket_items: DataFrame, long_basket: int
) -> tuple[LookupTable, int]:
    """Return a lookup of each long basket's `size` and the estimated bytes of all stripes."""
    size = col("size")
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    size_counts = basket_sizes.groupBy(
        when(size > long_basket, col("basket")).alias("basket"), size
    ).count()
    bytes_per_stripe = STRIPE_BYTES + PARTNER_BYTES * least(size, lit(long_basket)) / 2
    size_counts, metrics = checkpoint_with_metrics(
        size_counts, bytes=F.sum(col("count") * size * bytes_per_stripe)
    )
    long_basket_sizes = LookupTable(
        size_counts.filter(size > long_basket).drop("count"), "basket", stored=True
    )
    return long_basket_sizes, int(metrics["bytes"] or 0)


def _find_longest_baskets(basket_items: DataFrame, max_per_item: int) -> DataFrame:
    """Collect each item's `max_per_item` longest baskets as `spared`.

    Spark also applies the rank limit before the shuffle.
    """
    rank = row_number().over(Window.partitionBy("item").orderBy(desc("size"), "basket"))
    longest_baskets = basket_items.withColumn("rank", rank).filter(
        col("rank") <= max_per_item
    )
    return longest_baskets.groupBy("item").agg(collect_list("basket").alias("spared"))


def _build_short_basket_stripes(basket_items: DataFrame) -> DataFrame:
    # Use a fixed partition count, since the shuffle size is a poor estimate of the stripes' size.
    baskets = basket_items.repartition(
        get_shuffle_partitions(basket_items), "basket"
    ).groupBy("basket")
    items_by_frequency = sort_array(collect_list(struct("id", "needed", "parts")))
    return (
        baskets.agg(items_by_frequency.alias("entries"))
        .withColumn("ids", col("entries.id"))
        .select("basket", "ids", posexplode("entries").alias("index", "entry"))
        .filter("index + 1 < size(ids)")
        .selectExpr("basket", "entry.*", "slice(ids, index + 2, size(ids)) AS partners")
    )


def _build_long_basket_stripes(basket_items: DataFrame, chunk_size: int) -> DataFrame:
    """Build one stripe per item and basket chunk, skipping pairs that both defer the basket."""
    num_chunks = ceil(col("size") / chunk_size)
    join_sizes = basket_items.groupBy("basket").agg(
        count("*").alias("left_rows"), F.max(num_chunks).alias("right_rows")
    )
    partner_chunks = (
        basket_items.groupBy("basket", "spares", pmod(F.hash("id"), num_chunks))
        .agg(collect_list("id").alias("partners"))
        .select("basket", col("spares").alias("partners_spare"), "partners")
    )
    allowed_partner_flags = when(col("spares"), lit([False])).otherwise(
        lit([False, True])
    )
    keyed_items = basket_items.withColumn(
        "partners_spare", explode(allowed_partner_flags)
    )
    join_sizes = join_sizes.withColumn("partners_spare", explode(lit([False, True])))
    stripes = tiled_join(
        keyed_items,
        partner_chunks,
        join_sizes,
        ["basket", "partners_spare"],
        chunk_size,
    )
    return stripes.select("basket", "id", "needed", "parts", "partners")


def _aggregate_stripes(stripes: DataFrame, size_bytes: int) -> DataFrame:
    """Count co-occurrences (`seen`) for each `id` and `partner` that could be a frequent pair."""
    salt = pmod(F.hash("basket"), col("parts")).alias("part")
    partial_counts = (
        stripes.select("id", salt, "needed", "partners")
        .repartition(estimate_num_partitions(stripes, size_bytes), "id", "part")
        .sortWithinPartitions("id")
        .mapInArrow(_count_partners, "id bigint, partner bigint, seen bigint")
    )
    return checkpoint(
        partial_counts.groupBy("id", "partner").agg(F.sum("seen").alias("seen"))
    )


def _count_partners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, first_rows, row_item_indices = np.unique(
            batch["id"], return_index=True, return_inverse=True
        )
        emit_thresholds = batch["needed"].to_numpy()[first_rows]
        # The first and last items may span batch boundaries, so their counts must not be pruned.
        emit_thresholds[[0, -1]] = 1
        stripes = batch["partners"]
        pair_keys = (
            np.repeat(row_item_indices << ID_BITS, stripes.value_lengths())
            | stripes.flatten().to_numpy()
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        item_indices = pair_keys >> ID_BITS
        partner_ids = pair_keys & (1 << ID_BITS) - 1
        mask = (counts >= emit_thresholds[item_indices]) & (
            partner_ids > ids[item_indices]
        )
        yield pa.record_batch(
            {"id": ids[item_indices], "partner": partner_ids, "seen": counts}
        ).filter(mask)


def _resolve_item_pairs(pair_counts: DataFrame, items: DataFrame) -> DataFrame:
    item_lookup = LookupTable(
        items.select("id", struct("item", "count", "spared").alias("about")), "id"
    )
    with_first_item = item_lookup.join(pair_counts).selectExpr(
        "about AS one", "partner AS id", "seen"
    )
    with_both_items = item_lookup.join(with_first_item).withColumnRenamed(
        "about", "other"
    )
    return with_both_items.selectExpr(
        "if(one.item < other.item, one, other) AS a",
        "if(one.item < other.item, other, one) AS b",
        "seen + size(array_intersect(one.spared, other.spared)) AS together",
    ).selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "together",
        "a.count AS count_a",
        "b.count AS count_b",
    )
