"""Test distributed operators against brute-force results on skewed, multi-partition data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.compare import assert_same_rows
from tests.samples import at
from tillhouse.operators import components, ordering
from tillhouse.operators.asof import asof_join
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.deduplication import count_row_occurrences
from tillhouse.operators.heavy_hitters import find_heavy_hitters
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import lookup_join, tiled_join
from tillhouse.operators.labels import get_most_frequent_label
from tillhouse.operators.similarity import find_similar_sets
from tillhouse.session import create_local_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")

ARROW_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
SKEWED_SCHEMA = "kind string, value bigint, id bigint"


@pytest.fixture
def chance() -> random.Random:
    return random.Random(3)


@pytest.fixture
def skewed(chance) -> list[tuple[str, int, int]]:
    rows = [
        (chance.choice("aaaabbc"), chance.choice([5, chance.randrange(40)]), n)
        for n in range(502)
    ]
    return [*rows, ("alone", 1, 502)]


def make_membership_df(spark, sets: dict[int, set[int]], columns: tuple[str, str]):
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    return create_local_dataframe(spark, rows, "a bigint, b bigint").toDF(*columns)


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_numbers_are_ordered_and_consecutive(spark, skewed):
    df = create_local_dataframe(spark, skewed, SKEWED_SCHEMA)
    numbered_df = ordering.add_row_numbers(df, "n", ["kind", "value", "id"], after=10)
    assert_same_rows(
        numbered_df, [(*row, n) for n, row in enumerate(sorted(skewed), start=11)]
    )
    assert ordering.add_row_numbers(df.limit(0), "n", ["id"]).count() == 0


def test_table_row_numbers_are_stable_across_split_sizes(spark, tmp_path, configure):
    path = str(tmp_path / "rows")
    spark.range(0, 20_000, 1, 3).write.option("parquet.block.size", 4096).parquet(path)
    baseline = dict(
        ordering.add_row_numbers_to_table(spark.read.parquet(path), "n").collect()
    )
    configure("spark.sql.files.maxPartitionBytes", 8192)
    assert (
        dict(ordering.add_row_numbers_to_table(spark.read.parquet(path), "n").collect())
        == baseline
    )
    assert sorted(baseline.values()) == list(range(1, 20_001))


def test_filtered_scan_row_numbers_are_consecutive_for_any_split_size(
    spark, tmp_path, configure
):
    path = str(tmp_path / "rows")
    spark.range(0, 30_000, 1, 3).write.option("parquet.block.size", 4_096).parquet(path)
    scan_df = spark.read.parquet(path).filter("id % 3 = 0 AND id > 1000")
    for split_bytes in (10_000, 10**8):
        configure("spark.sql.files.maxPartitionBytes", split_bytes)
        numbered_df = ordering.add_row_numbers_to_scan(scan_df, "number")
        assert sorted(row.number for row in numbered_df.collect()) == list(
            range(1, 9_667)
        )
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    with pytest.raises(Exception, match="changed while rows were numbered"):
        numbered_df.select("number").collect()


def test_ranks_and_running_sums_within_groups(spark, skewed):
    expected = []
    for kind in {row[0] for row in skewed}:
        group = sorted(row for row in skewed if row[0] == kind)
        sums = list(accumulate(row[1] for row in group))
        expected += [
            (*row, n + 1, len(group), sums[n], sums[-1]) for n, row in enumerate(group)
        ]
    df = create_local_dataframe(spark, skewed, SKEWED_SCHEMA)
    assert_same_rows(
        ordering.rank_rows(df, ["value", "id"], ["kind"], "value"), expected
    )


def test_quantiles_within_groups(spark, skewed):
    df = create_local_dataframe(spark, skewed, SKEWED_SCHEMA)
    quantiles = ordering.compute_quantile_bounds(
        df, ["kind"], ["value", "id"], range(8), parts=7
    )
    quantiles = quantiles.select(
        "kind", "step", ordering.interpolate_quantile("value")
    ).collect()
    assert len(quantiles) == 4 * 8
    for kind, step, value in quantiles:
        values = [row[1] for row in skewed if row[0] == kind]
        assert value == pytest.approx(np.quantile(values, step / 7))


def test_most_frequent_label_ignores_nulls_and_breaks_ties_by_code_point(spark):
    labels = {
        1: ["b", "a", None, None],
        2: ["a", "B"],
        3: [None],
        4: ["🎁", "～"],
        5: ["z", "z", ""],
    }
    rows = [(key, label) for key, values in labels.items() for label in values]
    actual_df = get_most_frequent_label(
        create_local_dataframe(spark, rows, "key int, label string"), ["key"], "label"
    )
    assert dict(actual_df.collect()) == {1: "a", 2: "B", 3: None, 4: "～", 5: "z"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    key_expr = "nullif(if(id % 2 = 0, 7, id % 90), 9) AS key"
    df = spark.range(0, 6_000, 1, 12).selectExpr(key_expr, "id")
    lookup_df = spark.range(60).selectExpr("id AS key", "concat('name ', id) AS name")
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_salted_lookup_distributes_hot_key_across_partitions(spark, hot):
    df = spark.range(0, 64_000, 1, 64).selectExpr(f"if(id % 2 = 0, {hot}, id) AS key")
    joined_df = lookup_join(
        df, spark.range(500).selectExpr("id AS key", "id AS found"), "key", "left"
    )
    assert largest_partition_share(joined_df) < 0.3


def test_tiled_join_matches_plain_join_and_limits_skew(spark):
    left_df = spark.range(300).selectExpr("if(id < 280, 0, id) AS key", "id AS a")
    right_df = left_df.withColumnRenamed("a", "b")
    key_counts_df = (
        left_df.groupBy("key")
        .count()
        .selectExpr("key", "count left_rows", "count right_rows")
    )
    joined_df = tiled_join(left_df, right_df, key_counts_df, ["key"], tile_size=20)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.3


def test_asof_join_finds_latest_event(spark, chance):
    def sample_key_and_time() -> tuple:
        time = at("2024-01-01") + timedelta(hours=6 * chance.randrange(60))
        return chance.choice([None, 1, 1, 1, 2, 3]), chance.choice([None, *[time] * 9])

    rows = [sample_key_and_time() for _ in range(150)]
    events = [(*sample_key_and_time(), chance.randrange(9)) for _ in range(70)]
    expected = []
    for key, time in rows:
        candidates = [event for event in events if key and time and event[1]]
        prior_events = [(t, -tag) for k, t, tag in candidates if k == key and t <= time]
        expected.append((key, time, -max(prior_events)[1] if prior_events else None))
    joined_df = asof_join(
        create_local_dataframe(spark, rows, "key int, time timestamp_ntz"),
        create_local_dataframe(spark, events, "key int, time timestamp_ntz, tag int"),
        ["key"],
        "time",
        col("tag"),
    )
    assert_same_rows(joined_df.select("key", "time", "match.payload"), expected)


@pytest.mark.parametrize("links_per_task", [1, components.LINKS_PER_TASK])
def test_connected_components_of_chain_star_and_cycle(
    spark, chance, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = chance.sample(range(100), 100)
    edges = [*pairwise(chain), *((300, leaf) for leaf in range(200, 300))]
    edges += [(401, 402), (402, 403), (403, 401), (402, 401), (500, 500)]
    actual_df = connected_components(
        create_local_dataframe(spark, edges, "a int, b int").repartition(7)
    )
    nodes_by_root = {0: range(1, 100), 200: range(201, 301), 401: (402, 403)}
    assert_same_rows(
        actual_df,
        [(node, root) for root, nodes in nodes_by_root.items() for node in nodes],
    )


@pytest.mark.parametrize("min_count", [1, 3, 25])
def test_frequent_pairs_with_long_baskets_and_hot_items(
    spark, chance, configure, min_count
):
    configure(ARROW_BATCH_ROWS_SETTING, 50)
    sizes = [chance.choice([1, 3, 5, 9, 25]) for _ in range(150)] + [60, 70, 80]
    baskets = {
        n: {0, *chance.sample(range(20 + size), size)} for n, size in enumerate(sizes)
    }
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_count
    ]
    basket_items_df = make_membership_df(spark, baskets, ("basket", "item"))
    actual_df = find_frequent_pairs(
        basket_items_df, min_count, long_basket=8, baskets_per_part=40
    )
    assert_same_rows(actual_df, expected)


def test_frequent_pairs_avoids_pair_explosion_for_very_large_baskets(spark):
    basket_expr = "explode(array(-1, -2, id div 2)) AS basket"
    pairs_df = find_frequent_pairs(
        spark.range(200_000).selectExpr(basket_expr, "id AS item"), min_count=3
    )
    summary_df = pairs_df.groupBy("together", expr("item_b - item_a")).count()
    assert summary_df.collect() == [(3, 1, 100_000)]


def test_frequent_itemsets_up_to_max_size(spark, chance):
    baskets = {
        n: set(chance.sample(range(12), chance.choice([1, 4, 7, 12])))
        for n in range(60)
    }
    counts = Counter(
        itemset
        for items in baskets.values()
        for size in (2, 3, 4)
        for itemset in combinations(sorted(items), size)
    )
    actual_df = find_frequent_itemsets(
        make_membership_df(spark, baskets, ("basket", "item")), 19, max_size=4
    )
    expected = [
        (list(itemset), count) for itemset, count in counts.items() if count >= 19
    ]
    assert {len(itemset) for itemset, _ in expected} == {2, 3, 4} and len(
        expected
    ) < len(counts)
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(
    spark, chance, threshold
):
    sets = defaultdict(set, {1000: set(range(900)), 1001: set(range(100, 950))})
    for set_id in range(120):
        token_pool = range(set_id % 6 * 9, set_id % 6 * 9 + 12)
        sets[set_id] = {0, *chance.sample(token_pool, chance.randrange(2, 13))}
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if min(len(x), len(y)) >= 5 and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    actual_df = find_similar_sets(
        make_membership_df(spark, sets, ("owner", "token")), threshold, min_size=5
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("order", ["id", "value"])
def test_heavy_hitters_meet_error_bound_for_any_row_order(spark, configure, order):
    configure(ARROW_BATCH_ROWS_SETTING, 300)
    value = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 20 = 1 THEN 1 WHEN id % 7 > 0 THEN id END"
    df = (
        spark.range(0, 30_000, 1, 5)
        .withColumn("value", expr(value))
        .orderBy(order)
        .cache()
    )
    counts = Counter(row.value for row in df.collect() if row.value is not None)
    actual = find_heavy_hitters(df, "value", min_share=0.03, error=0.01).collect()
    df.unpersist()
    assert sorted(row.value for row in actual) == [0, 1]
    for value, estimate, total in actual:
        assert total == counts.total()
        assert 0 <= counts[value] - estimate <= 0.01 * total


def test_counts_duplicates_across_batches_with_null_safe_equality(
    spark, chance, configure
):
    configure(ARROW_BATCH_ROWS_SETTING, 50)
    texts = [None, "", "a", "a", "a", "A", "a "]
    prices = [None, 0.0, -0.0, 1.5, np.inf, np.nan]
    rows = [(chance.choice(texts), chance.choice(prices)) for _ in range(900)]
    df = create_local_dataframe(spark, rows, "text string, price double").repartition(3)
    assert_same_rows(count_row_occurrences(df), df.groupBy("text", "price").count())
    assert count_row_occurrences(df.filter("text = 'none'")).collect() == []
