"""Near-duplicate document clustering using Order MinHash and banded alignment.

Two texts match if the edit similarity of their word shingle sequences (one minus the edit distance
divided by the longer length) meets the threshold. Clusters are connected components of matches.

1. Collapse exact duplicates into one node, and bucket the nodes by sketch value.
2. Align each bucket member with the bucket's leader, which takes a linear number of comparisons.
3. For buckets that still span several clusters, use a prefix filter to find cross-cluster
   candidates and align those too. This avoids both capping buckets and comparing all pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillhouse.llm import order_minhash
from tillhouse.llm.alignment import within_edit_distance
from tillhouse.llm.columns import (
    make_batch_udf,
    make_elementwise_udf,
    temp_column_name,
    text_digest,
    sanitize_text,
    join_results_by_digest,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import (
    LookupTable,
    lookup_join,
    filter_history_by_keys,
    tiled_join,
)
from tillhouse.scratch import checkpoint, workspace
from tillhouse.session import run_concurrently

# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-9
TILE_ROWS = 128


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    A matching pair shares at least `threshold / (2 - threshold)` of its shingles, and each sketch
    collides with a probability of about that fraction to the power of `sketch_length`. The defaults
    miss about 2 in 10,000 pairs at the threshold, and under one in a million at 0.9 or above.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketches: int = 24
    sketch_length: int = 3


def label_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Add `class_id` (the minimum `doc_id` in each row's cluster) and `class_size` (its row count).

    Case and punctuation are ignored. Null, empty and blank texts form one cluster. Rows are
    clustered by text, so ids may be duplicated or null; `class_id` is null only if every id in the
    cluster is null.
    """
    return join_results_by_digest(
        documents,
        _find_duplicate_clusters(documents, config),
        class_id=lambda cluster: coalesce(cluster["class_id"], "doc_id"),
        class_size=lambda cluster: coalesce(cluster["class_size"], lit(1)),
    )


def drop_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one row, with the minimum `doc_id`, per `label_near_duplicates` cluster."""
    cluster_col = temp_column_name("class")
    digest_col = temp_column_name("digest")
    clusters = _find_duplicate_clusters(documents, config)
    labelled = join_results_by_digest(
        documents, clusters, **{cluster_col: lambda result: result}
    )
    cluster = col(cluster_col)
    representatives = labelled.filter(
        cluster["is_first"] & cluster["class_id"].eqNullSafe(col("doc_id"))
    )
    deduplicated = (
        representatives.withColumn(digest_col, text_digest())
        .dropDuplicates([digest_col])
        .drop(digest_col)
    )
    return labelled.filter(cluster.isNull()).union(deduplicated).drop(cluster_col)


def _find_duplicate_clusters(
    documents: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return `class_id`, `class_size` and `is_first` for each `digest` in a multi-row cluster."""
    spark = documents.sparkSession
    with workspace(spark) as materialize:
        nodes = materialize(_sketch_distinct_texts(documents, config))
        members = materialize(_bucket_members(nodes))
        sequences, pairs = run_concurrently(
            spark,
            lambda: materialize(_candidate_shingles(documents, nodes, members, config)),
            lambda: checkpoint(_pairs_with_leaders(members, config)),
        )
        roots = connected_components(_verify_pairs(pairs, sequences, config))
        unresolved = LookupTable(_unresolved_nodes(members, roots), "node")
        if not unresolved.is_empty:
            pairs = checkpoint(
                _cross_cluster_candidates(unresolved.join(sequences), config)
            )
            roots = connected_components(
                roots.union(_verify_pairs(pairs, sequences, config))
            )
        return checkpoint(_summarise_clusters(_with_cluster(nodes, roots)))


def _sketch_distinct_texts(
    documents: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Build one `node` per distinct text.

    Each node has the text's `digest`, minimum `doc_id`, `copies`, `length` and `sketch`.
    """
    multipliers = order_minhash.permutation_multipliers(config.sketches)

    def sketch_text(text: str) -> tuple[int, np.ndarray]:
        shingles = order_minhash.hash_shingles(text, config.shingle_words)
        sketch = order_minhash.compute_sketch(
            shingles, multipliers, config.sketch_length
        )
        return len(shingles), sketch.view(np.int64)

    sketch_struct = make_elementwise_udf(
        sketch_text, "length int, sketch array<bigint>"
    )(sanitize_text("text"))
    return (
        documents.select(
            "doc_id", text_digest().alias("digest"), sketch_struct.alias("about")
        )
        .groupBy("digest")
        .agg(F.min("doc_id"), count("*"), first("about"))
        .toDF("digest", "doc_id", "copies", "about")
        .select(monotonically_increasing_id().alias("node"), "*", "about.*")
        .drop("about")
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `node`, `bucket` and bucket `size` for the members of every multi-node bucket.

    A node's `centrality` is the sum of its bucket sizes. It is highest for the original of a set
    of edited copies, which makes that text the leader most likely to match the other members.
    """
    entries = nodes.select("node", "length", explode("sketch").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    members = LookupTable(bucket_sizes, "bucket", large=True).join(entries)
    return members.withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("node"))
    )


def _candidate_shingles(
    documents: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    config: NearDuplicateConfig,
) -> DataFrame:
    """Compute `shingles` for each node that shares a bucket with another node."""
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "digest", "node"
    )
    texts = documents.select(
        text_digest().alias("digest"), sanitize_text("text").alias("text")
    )
    shingles_udf = make_elementwise_udf(
        lambda text: order_minhash.hash_shingles(text, config.shingle_words).view(
            np.int64
        ),
        "array<bigint>",
    )
    distinct_texts = lookup_join(texts, candidates, "digest").dropDuplicates(["node"])
    return distinct_texts.select("node", shingles_udf("text").alias("shingles"))


def _pairs_with_leaders(members: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    leader = F.max(struct("centrality", "node", "length")).alias("leader")
    with_leader = LookupTable(
        members.groupBy("bucket").agg(leader), "bucket", large=True
    ).join(members)
    length_filter = least("length", "leader.length") >= _min_shared_shingles(
        config, "length", "leader.length"
    )
    pairs = with_leader.filter(length_filter).select(
        "node", col("leader.node").alias("other")
    )
    return pairs.filter("node <> other").distinct()


def _verify_pairs(
    pairs: DataFrame, sequences: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Keep the (`node`, `other`) pairs whose edit similarity meets the threshold."""

    def is_match(*sides: pa.ListScalar) -> bool:
        left, right = (side.values.to_numpy().view(np.uint64) for side in sides)
        max_length = max(len(left), len(right))
        min_shared = math.ceil(config.threshold * max_length - TOLERANCE)
        return within_edit_distance(left, right, max_length - min_shared)

    match_udf = make_batch_udf(
        lambda *sides: pa.array(map(is_match, *sides), pa.bool_()), "boolean"
    )
    with_shingles = pairs
    for join_key in pairs.columns:
        shingles = filter_history_by_keys(
            sequences.toDF(join_key, f"{join_key}_shingles"), pairs, join_key
        )
        with_shingles = LookupTable(shingles, join_key, stored=True, large=True).join(
            with_shingles, skewed_as=pairs
        )
    return with_shingles.filter(match_udf("node_shingles", "other_shingles")).select(
        *pairs.columns
    )


def _unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span multiple clusters.

    Buckets of size two are skipped because their only pair has already been checked.
    """
    clustered = _with_cluster(members.filter("size > 2"), roots)
    bucket_flags = clustered.groupBy("bucket").agg(
        (F.min("class") < F.max("class")).alias("mixed")
    )
    unresolved = lookup_join(clustered, bucket_flags.filter("mixed"), "bucket")
    return unresolved.select("node", "class").distinct()


def _cross_cluster_candidates(
    texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return every cross-cluster pair of texts that could share enough shingles to match.

    Texts are joined on their prefix shingles. For each shingle, texts outside its largest cluster
    are paired with the rest in a tiled join, which avoids a self-join of a very large cluster.
    """
    prefixes = checkpoint(_shingle_prefixes(texts, config))
    cluster_counts = prefixes.groupBy("shingle", "class").count()
    shingle_stats = cluster_counts.groupBy("shingle").agg(
        F.max(struct("count", "class"))["class"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("left_rows"),
        F.sum("count").alias("right_rows"),
    )
    shingle_stats = LookupTable(shingle_stats.filter("left_rows > 0"), "shingle")
    left = (
        shingle_stats.join(prefixes)
        .filter("class <> largest")
        .drop("left_rows", "right_rows")
    )
    right = prefixes.select(
        "shingle", struct("node", "class", "length", "rest").alias("other")
    )
    return (
        tiled_join(left, right, shingle_stats.table, ["shingle"], TILE_ROWS)
        .filter("other.class = largest OR other.class < class")
        .filter(
            least("rest", "other.rest")
            >= _min_shared_shingles(config, "length", "other.length")
        )
        .select("node", col("other.node").alias("other"))
        .distinct()
    )


def _shingle_prefixes(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return each text's prefix: its rarest shingles, one of which any cross-cluster match shares.

    `rest` counts the text's shingles from the current one onward. Shingles found in only one
    cluster are excluded, so a text that shares only boilerplate with others has an empty prefix.
    """
    occurrences = texts.select(
        "node",
        "class",
        size("shingles").alias("length"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats = occurrences.groupBy("shingle").agg(
        count("*").alias("uses"), (F.min("class") < F.max("class")).alias("crosses")
    )
    rarest_first = sort_array(collect_list(struct("uses", "shingle")))["shingle"]
    return (
        LookupTable(
            shingle_stats.filter("crosses").drop("crosses"), "shingle", large=True
        )
        .join(occurrences)
        .groupBy("node", "class", "length")
        .agg(rarest_first.alias("ranked"), count("*").alias("shared"))
        .select("*", posexplode("ranked").alias("place", "shingle"))
        .filter("NOT shingle <=> get(ranked, place - 1)")
        .selectExpr("shingle", "node", "class", "length", "shared - place AS rest")
        .filter(col("rest") >= _min_shared_shingles(config, "length"))
    )


def _min_shared_shingles(config: NearDuplicateConfig, *length_cols: str) -> Column:
    """Return the minimum number of shingles that texts of these lengths must share to match."""
    return config.threshold * greatest(lit(0), *length_cols) - TOLERANCE


def _with_cluster(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "class", coalesce("root", "node")
    )


def _summarise_clusters(nodes: DataFrame) -> DataFrame:
    representative = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
    clusters = nodes.groupBy("class").agg(
        representative, F.sum("copies").alias("class_size")
    )
    return lookup_join(nodes, clusters.filter("class_size > 1"), "class").select(
        "digest",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("digest") == col("first.digest")).alias("is_first"),
    )
