"""Level-wise frequent itemset mining over baskets."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    posexplode,
    size,
    sort_array,
)

from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.joins import LookupTable, lookup_join
from tillhouse.scratch import checkpoint

LEVEL_COLUMNS = ("prefix", "last", "baskets")


def find_frequent_itemsets(
    basket_items: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return all itemsets of 2 to `max_size` items that occur in at least `min_count` baskets.

    `basket_items` has one row per distinct `basket` and `item`, and is read several times. The
    result has the `items` in ascending order and their support count as `baskets`.

    Only frequent itemsets are extended, one item at a time. Baskets are first pruned to the items
    that appear in a frequent pair. If `min_count` is a fraction s of all baskets, there are at most
    (mean basket size)/s such items, which bounds the size of every array here.
    """
    pairs = find_frequent_pairs(basket_items, min_count).select(
        array("item_a"), "item_b", "together"
    )
    levels = [checkpoint(pairs.toDF(*LEVEL_COLUMNS))]
    paired_items = levels[0].select(
        explode(array_append("prefix", col("last"))).alias("item")
    )
    baskets = lookup_join(
        basket_items, paired_items.distinct(), "item", "left_semi"
    ).groupBy("basket")
    basket_arrays = baskets.agg(sort_array(collect_list("item")).alias("rest"))
    # Deduplicate identical baskets so that each is processed once, weighted by `count`.
    basket_arrays = checkpoint(
        basket_arrays.filter(size("rest") > 2).groupBy("rest").count()
    )

    projections = _extend_prefixes(
        basket_arrays.withColumn("prefix", F.slice("rest", 1, 0))
    )
    for _ in range(3, max_size + 1):
        extensions = (
            levels[-1].groupBy("prefix").agg(collect_list("last").alias("frequent"))
        )
        extensions = LookupTable(extensions, "prefix")
        if extensions.is_empty:
            break
        pruned = extensions.join(projections).withColumn(
            "rest", array_intersect("rest", "frequent")
        )
        projections = _extend_prefixes(pruned)
        candidates = (
            projections.withColumn("last", explode("rest"))
            .groupBy("prefix", "last")
            .sum("count")
        )
        levels.append(
            checkpoint(
                candidates.toDF(*LEVEL_COLUMNS).filter(col("baskets") >= min_count)
            )
        )
    itemsets = reduce(DataFrame.unionByName, levels)
    return itemsets.select(
        array_append("prefix", col("last")).alias("items"), "baskets"
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend `prefix` with each item of `rest` in turn, leaving only the later items in `rest`."""
    exploded = projections.select(
        "prefix", "rest", "count", posexplode("rest").alias("index", "item")
    )
    return exploded.filter(col("index") + 1 < size("rest")).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        "count",
    )
