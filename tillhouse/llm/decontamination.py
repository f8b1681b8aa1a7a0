"""Benchmark contamination detection using only built-in Spark functions.

Each text is scanned with sliding windows of roughly the benchmark items' length, and the windows'
SimHash fingerprints are looked up in a multi-index of item windows. Edits can push every window
outside the Hamming radius, so the index also contains anchors: an item's highest-weight shingles,
chosen so that the remaining ones cannot reach the threshold. Anchors are probed at every word.

Any passage that reaches the threshold must contain an anchor, even if truncated, edited or
reordered. Exact weighted shingle similarity is computed for every passage around a candidate match.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    log1p,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tillhouse.llm import simhash
from tillhouse.llm.columns import (
    temp_column_name,
    text_digest,
    sanitize_text,
    join_results_by_digest,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import rank_rows
from tillhouse.scratch import checkpoint

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Each item uses the widest window that fits inside its shortest match at any alignment.
# Matches too short for any window are detected by anchors.
WINDOW_WIDTHS = (7, 15, 21, 30, 45, 60, 90)
# Window stride for documents, in words. Benchmark items use a stride of 1.
STRIDE = 4
# Anchors use a negative table ID and negative keys to avoid colliding with fingerprints.
ANCHOR_TABLE = -1
SIGN_BIT = -(2**63)
SEGMENT_WORDS = 4_096
SHORT_WORD_BYTES = 3
# Narrow windows are prone to false positives, so use a smaller radius. Anchors cover any misses.
WORDS_PER_RADIUS_BIT = 3
INDEX_BYTES = 128 * 1024 * 1024
BYTES_PER_WINDOW = 128
BYTES_PER_SHINGLE = 128
# Use decimals so that adding and then subtracting a weight leaves no rounding error.
WEIGHT_TYPE = "decimal(18,15)"
# Prevents rounding errors from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark items against documents.

    Similarity is the fraction of an item's shingle weight contained in one item-sized passage.
    Shingles common to many items are down-weighted, so shared question templates contribute little.
    `radius` is the maximum Hamming radius; narrow windows are limited to one bit per three words.
    If the index exceeds `index_bytes`, the benchmark is split into blocks, with one scan per block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7
    index_bytes: int = INDEX_BYTES


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add `contaminated`, the match count `n_items`, and the best match's `item_id` and `similarity`.

    `benchmark` must have `item_id` and `text` columns. Matching ignores case and punctuation. Items
    shorter than one shingle never match, and duplicate items count once. Clean rows, including null
    and empty texts, get a null `item_id` and similarity 0. Ties go to the smallest `item_id`.
    """
    return join_results_by_digest(
        documents,
        _find_contaminated_texts(documents, benchmark, config),
        contaminated=isnotnull,
        n_items=lambda result: coalesce(result["n_items"], lit(0)),
        item_id=lambda result: result["item_id"],
        similarity=lambda result: coalesce(result["similarity"], lit(0.0)),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving the rest unchanged."""
    is_clean_col = temp_column_name("is_clean")
    matches = _find_contaminated_texts(documents, benchmark, config)
    return (
        join_results_by_digest(documents, matches, **{is_clean_col: isnull})
        .filter(is_clean_col)
        .drop(is_clean_col)
    )


def _find_contaminated_texts(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    items = checkpoint(_build_weighted_items(benchmark, config))
    max_passage_words = F.max(F.size("words") + 2 * col("slack"))
    blocks = items.groupBy("block").agg(
        sort_array(collect_set("width")), max_passage_words
    )
    matches = []
    for block, widths, passage_words in blocks.collect() or [(0, WINDOW_WIDTHS[:1], 0)]:
        segments = _split_into_segments(documents, passage_words)
        block_items = items.filter(col("block") == block)
        matches.append(
            checkpoint(_find_block_matches(segments, block_items, widths, config))
        )
    best_item_id = F.min(struct(-col("similarity"), "item_id"))["item_id"].alias(
        "item_id"
    )
    return (
        reduce(DataFrame.union, matches)
        .groupBy("digest")
        .agg(
            count("*").alias("n_items"),
            best_item_id,
            F.max("similarity").alias("similarity"),
        )
    )


def _split_into_segments(documents: DataFrame, passage_words: int) -> DataFrame:
    """Bound row size by splitting `words` into segments that start at `first` and overlap by a passage."""
    step = max(SEGMENT_WORDS, 4 * passage_words)
    max_start = greatest(F.size("words") - passage_words, lit(1))
    return (
        documents.select(text_digest().alias("digest"), _normalized_words())
        .withColumn("first", explode(sequence(lit(1), max_start, lit(step))))
        .select(
            "digest",
            "first",
            F.slice("words", "first", step + passage_words).alias("words"),
        )
    )


def _assign_item_blocks(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Tokenize and deduplicate valid items, then assign each an `item` number and an index `block`.

    `slack` is the number of words by which a passage extends past the item at each end.
    """
    n_words = F.size("words")
    max_missing_shingles = floor(
        (1 - config.threshold) * (n_words - config.shingle_words + 1) + TOLERANCE
    )
    entries_per_window = simhash.NUM_BLOCKS * len(
        simhash.build_probe_masks(config.radius)
    )
    bytes_per_word = BYTES_PER_SHINGLE + BYTES_PER_WINDOW + 8 * entries_per_window
    valid_items = (
        benchmark.select("item_id", _normalized_words())
        .filter(n_words >= config.shingle_words)
        .distinct()
        .withColumn("bytes", n_words.cast("bigint") * bytes_per_word)
    )
    return rank_rows(valid_items, ["item_id", "words"], summing="bytes").select(
        col("rank").alias("item"),
        "item_id",
        "words",
        (max_missing_shingles + STRIDE).cast("int").alias("slack"),
        floor((col("running") - col("bytes")) / config.index_bytes).alias("block"),
        col("group_size").alias("all_items"),
    )


def _build_weighted_items(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return items with their distinct shingles in equal-weight `groups` and their `total` weight.

    Window `width` is derived from the weights, since a match may omit a long shared template.
    """
    items = checkpoint(_assign_item_blocks(benchmark, config))
    exploded_shingles = posexplode(_hash_shingles("words", config)).alias(
        "at", "shingle"
    )
    occurrences = items.select("item", "all_items", exploded_shingles)
    item_counts = occurrences.groupBy("shingle").agg(
        count_distinct("item").alias("count")
    )
    idf = log1p(col("all_items") / col("count")).alias("weight")
    weights = checkpoint(
        lookup_join(occurrences, item_counts, "shingle").select(
            "item", "at", "shingle", idf
        )
    )
    weight_groups = (
        weights.groupBy("item", "weight")
        .agg(collect_set("shingle").alias("shingles"))
        .groupBy("item")
        .agg(sort_array(collect_list(struct("weight", "shingles"))).alias("groups"))
    )
    valid_widths = F.filter(
        lit(list(WINDOW_WIDTHS)), lambda width: width <= col("shortest_copy") - STRIDE
    )
    return (
        items.join(weight_groups, "item")
        .join(_min_match_lengths(weights, config), "item")
        .withColumn("total", _sum_group_weights(F.size))
        .withColumn("width", coalesce(array_max(valid_widths), lit(WINDOW_WIDTHS[0])))
    )


def _min_match_lengths(weights: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compute the word count of each item's shortest span that reaches the weight threshold.

    Repeated shingles count at every occurrence, so `shortest_copy` is a lower bound.
    """
    item_window = Window.partitionBy("item")
    weight = col("weight")
    is_first = col("at") == F.min("at").over(Window.partitionBy("item", "shingle"))
    required_weight = (config.threshold - TOLERANCE) * F.sum(
        when(is_first, weight)
    ).over(item_window)
    # A span may start at any shingle whose start marker's `level` is at most the end marker's.
    markers_expr = (
        "stack(2, running - weight, at, running - needed, NULL) AS (level, begin)"
    )
    latest_start = F.max("begin").over(item_window.orderBy("level"))
    return (
        weights.withColumns(
            {
                "running": F.sum(weight).over(item_window.orderBy("at")),
                "needed": required_weight,
            }
        )
        .selectExpr("item", "at", markers_expr)
        .withColumn("run", col("at") - latest_start + config.shingle_words)
        .filter(isnull("begin"))
        .groupBy("item")
        .agg(F.min("run").alias("shortest_copy"))
    )


def _find_block_matches(
    segments: DataFrame, items: DataFrame, widths: Sequence[int], config: OverlapConfig
) -> DataFrame:
    """Return the (`digest`, `item_id`) pairs that reach the threshold for one block of `items`.

    Broadcast size is bounded by the block size. Full texts are never shuffled; the region around a
    candidate (`stretch`) is shuffled only if it reaches the threshold as a whole.
    """
    span, start = col("span"), col("start")
    passage_shingles = F.size("words") + 2 * col("slack") - config.shingle_words + 1
    items = items.withColumn("span", passage_shingles)
    weights = checkpoint(_shingle_weights(items))
    item_details = items.select("item", "item_id", "groups", "total", "span")
    candidates = _find_candidates(
        segments, items, _select_anchor_shingles(weights, config), widths, config
    )
    # A region covers every passage containing its candidate. Candidates in one span share a region.
    region_start = greatest(start - start % span - span, lit(0))
    matched_weight = _sum_group_weights(
        lambda shingles: F.size(array_intersect(shingles, "stretch"))
    )
    matched_shingles = (
        candidates.join(broadcast(item_details), "item")
        .withColumn("stretch", F.slice("shingles", region_start + 1, 3 * span + STRIDE))
        .withColumn("offset", col("first") + region_start)
        # The explode blocks filter pushdown into the join, which would disable whole-stage codegen.
        .withColumn("at_most", explode(array(matched_weight / col("total"))))
        .filter(col("at_most") >= config.threshold - TOLERANCE)
        .select("digest", "item", "item_id", "offset", "stretch")
        .distinct()
        .select("*", posexplode("stretch").alias("index", "shingle"))
        .withColumn("at", col("offset") + col("index"))
        .join(broadcast(weights), ["item", "shingle"])
    )
    return _score_best_passages(matched_shingles).filter(
        col("similarity") >= config.threshold - TOLERANCE
    )


def _shingle_weights(items: DataFrame) -> DataFrame:
    """Explode items into shingles with `weight`, a `running` sum by ascending weight, and `total`."""
    item_window = Window.partitionBy("item")
    weight = col("weight").cast(WEIGHT_TYPE).alias("weight")
    return (
        items.select("item", "span", inline("groups"))
        .select("item", "span", weight, explode("shingles").alias("shingle"))
        .withColumn(
            "running", F.sum("weight").over(item_window.orderBy("weight", "shingle"))
        )
        .withColumn("total", F.sum("weight").over(item_window))
    )


def _select_anchor_shingles(weights: DataFrame, config: OverlapConfig) -> DataFrame:
    """Select enough of each item's top-weighted shingles that the rest cannot reach the threshold."""
    return weights.filter(
        _weight_fraction("running") >= config.threshold - TOLERANCE
    ).select(
        "item",
        lit(ANCHOR_TABLE).alias("table"),
        _anchor_key(col("shingle")).alias("indexed"),
    )


def _score_best_passages(matched_shingles: DataFrame) -> DataFrame:
    """Compute the best passage `similarity` per text and item from matched shingle positions (`at`).

    Only the first occurrence of a shingle within the sliding passage contributes its weight.
    """
    position, weight = col("at"), col("weight")
    prev_position = lag(position).over(
        Window.partitionBy("digest", "item", "shingle").orderBy(position)
    )
    weight_deltas = array(
        struct(col("enters").alias("place"), weight.alias("change")),
        struct(position.alias("place"), (-weight).alias("change")),
    )
    running_window = Window.partitionBy("digest", "item").orderBy("place")
    return (
        matched_shingles.withColumn(
            "enters", greatest(prev_position, position - col("span"))
        )
        .select("digest", "item", "item_id", "total", inline(weight_deltas))
        .withColumn("inside", F.sum("change").over(running_window))
        .groupBy("digest", "item", "item_id")
        .agg(F.max(_weight_fraction("inside")).alias("similarity"))
    )


def _find_candidates(
    segments: DataFrame,
    items: DataFrame,
    anchors: DataFrame,
    widths: Sequence[int],
    config: OverlapConfig,
) -> DataFrame:
    """Return the `item`, `start` and segment `shingles` for each SimHash or anchor match."""
    table_id = (array_position(lit(list(widths)), col("width")) - 1).cast("int")
    item_fingerprints = checkpoint(
        _windows(items.select("item", "words", "width"), widths, stride=1)
        .filter("start + width <= size(words)")
        .select(
            "item",
            table_id.alias("table"),
            get("fingerprints", table_id).alias("indexed"),
        )
        .distinct()
    )
    radii = [min(config.radius, width // WORDS_PER_RADIUS_BIT) for width in widths]
    table_radius = get(lit(radii), "table")
    block_keys = array(*simhash.build_block_keys("indexed", "table"))
    index = (
        item_fingerprints.withColumn("own_key", explode(block_keys))
        .withColumn("flip", explode(lit(simhash.build_probe_masks(config.radius))))
        .filter(bit_count("flip") * simhash.NUM_BLOCKS <= table_radius)
        .select(col("own_key").bitwiseXOR(col("flip")).alias("key"), "indexed")
        .union(anchors.select(col("indexed").alias("key"), "indexed"))
        .groupBy("key")
        .agg(collect_set("indexed").alias("nearby"))
    )
    anchor_keys = (
        _anchor_key(get("shingles", col("start") + offset)) for offset in range(STRIDE)
    )
    is_anchor = col("key") < 0
    key_table_id = when(is_anchor, ANCHOR_TABLE).otherwise(
        simhash.extract_table_id("key")
    )
    hamming_distance = bit_count(
        get("fingerprints", "table").bitwiseXOR(col("indexed"))
    )
    return (
        _windows(
            segments.withColumn("shingles", _hash_shingles("words", config)),
            widths,
            STRIDE,
        )
        .withColumn("key", explode_outer(concat("keys", array(*anchor_keys))))
        .join(broadcast(index), "key")
        .withColumns({"table": key_table_id, "indexed": explode("nearby")})
        .filter(is_anchor | (hamming_distance <= table_radius))
        .join(broadcast(item_fingerprints.union(anchors)), ["table", "indexed"])
        .select("digest", "first", "shingles", "item", "start")
    )


def _anchor_key(shingle: Column) -> Column:
    return shingle.bitwiseOR(lit(SIGN_BIT))


def _weight_fraction(weight_col: str) -> Column:
    return col(weight_col).cast("double") / col("total").cast("double")


def _normalized_words() -> Column:
    """Tokenize `text` into uppercase words, so that a text always matches its all-caps version."""
    return regexp_extract_all(upper(sanitize_text("text")), lit(WORD_PATTERN), 0).alias(
        "words"
    )


def _windows(texts: DataFrame, widths: Sequence[int], stride: int) -> DataFrame:
    """Compute SimHash fingerprints over sliding windows of words.

    Short words are hashed with the next word so that a few common ones don't dominate every bit.
    """

    def hash_word(word: Column, index: Column) -> Column:
        is_short = octet_length(word) <= SHORT_WORD_BYTES
        return xxhash64(word, when(is_short, get("words", index + 1)))

    hashed = texts.withColumn("hashes", transform("words", hash_word))
    return simhash.fingerprint_windows(hashed, widths, stride)


def _hash_shingles(words_col: str, config: OverlapConfig) -> Column:
    # Avoid `slice`, which copies the whole array on every call inside a higher-order function.
    size = config.shingle_words
    hash_args = ", ".join(
        f"get({words_col}, first + {offset})" for offset in range(size)
    )
    starts = f"sequence(0, greatest(size({words_col}) - {size}, 0))"
    return expr(f"transform({starts}, first -> xxhash64({hash_args}))")


def _sum_group_weights(count_fn: Callable[[Column], Column]) -> Column:
    """Sum `weight * count_fn(shingles)` over an item's `groups`."""
    return aggregate(
        "groups",
        lit(0.0),
        lambda acc, group: acc + group["weight"] * count_fn(group["shingles"]),
    )
