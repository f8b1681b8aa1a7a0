"""Exact Jaccard similarity join using prefix filtering (Xiao et al., 2008) and a bitmap filter."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tillhouse.operators.joins import LookupTable, lookup_join, tiled_join
from tillhouse.operators.ordering import rank_rows
from tillhouse.scratch import materialize_to_parquet

SIGNATURE_WORDS = tuple(f"word_{index}" for index in range(8))


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find set pairs `owner_a` < `owner_b` with `jaccard` >= `threshold`, and their `shared` count.

    `members` has one row per distinct `owner` (set ID) and `token`, and is read several times.
    Sets are never collected into a single row, so they can be arbitrarily large.
    """
    candidates = _generate_candidate_pairs(members, threshold, min_size)
    overlaps = (
        lookup_join(members, candidates, "owner")
        .join(
            members.withColumnRenamed("owner", "other"), ["other", "token"], "left_semi"
        )
        .groupBy("owner", "other", "both_sizes")
        .agg(count("*").alias("shared"))
    )
    union_size = col("both_sizes") - col("shared")
    return overlaps.filter(
        _meets_min_ratio(col("shared"), threshold, union_size)
    ).select(
        least("owner", "other").alias("owner_a"),
        greatest("owner", "other").alias("owner_b"),
        "shared",
        (col("shared") / union_size).alias("jaccard"),
    )


def _generate_candidate_pairs(
    members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return the (`owner`, `other`) pairs that pass the prefix, positional and bitmap filters.

    Set `other` is at least as large as set `owner`. With tokens sorted by ascending frequency, the
    first token that two similar sets share must have enough tokens `remaining` in both. Sets are
    therefore joined only on their rarer tokens, skipping frequent ones that would pair most sets.
    """
    token_counts = members.groupBy("token").agg(count("*").alias("holders"))
    ranked = rank_rows(
        lookup_join(members, token_counts, "token"),
        ["holders", "token"],
        within=["owner"],
    )
    set_size = col("group_size")
    remaining = set_size - col("rank") + 1
    prefixes = ranked.filter(
        (set_size >= min_size)
        & (col("holders") > 1)
        & _meets_min_ratio(remaining, threshold, set_size)
    ).select("token", "owner", set_size.alias("size"), remaining.alias("remaining"))
    prefixes = materialize_to_parquet(prefixes)
    signatures = LookupTable(_compute_signatures(members), "owner")

    # The intersection of two similar sets is at least this fraction of the sum of their sizes.
    min_overlap = threshold / (1 + threshold)
    in_index_prefix = _meets_min_ratio(col("remaining"), 2 * min_overlap, col("size"))
    key_counts = prefixes.groupBy("token").agg(
        count_if(in_index_prefix).alias("left_rows"), count("*").alias("right_rows")
    )
    with_signatures = signatures.join(prefixes)
    larger_sets = with_signatures.withColumnsRenamed(
        {c: f"other_{c}" for c in with_signatures.columns if c != "token"}
    )
    shared_tokens = key_counts.filter("left_rows > 0 AND right_rows > 1")
    joined = tiled_join(
        with_signatures.filter(in_index_prefix), larger_sets, shared_tokens, ["token"]
    )

    combined_size = col("size") + col("other_size")
    hamming_distance = sum(
        bit_count(expr(f"{word} ^ other_{word}")) for word in SIGNATURE_WORDS
    )
    candidates = joined.filter(
        expr("size < other_size OR (size = other_size AND owner < other_owner)")
        & _meets_min_ratio(
            least("remaining", "other_remaining"), min_overlap, combined_size
        )
        & _meets_min_ratio(
            combined_size - hamming_distance, 2 * min_overlap, combined_size
        )
    )
    pair_cols = [
        "owner",
        col("other_owner").alias("other"),
        combined_size.alias("both_sizes"),
    ]
    return candidates.select(*pair_cols).distinct()


def _compute_signatures(members: DataFrame) -> DataFrame:
    """Compute a 512-bit XOR signature per set, in which each token flips one bit.

    The Hamming distance of two signatures is a lower bound on the number of differing tokens.
    """
    hashed = members.select("owner", xxhash64("token").alias("hash"))
    word_index = pmod(shiftright("hash", 6), len(SIGNATURE_WORDS))
    bit_mask = expr("shiftleft(1L, int(hash & 63))")
    return hashed.groupBy("owner").agg(
        *(
            bit_xor(when(word_index == index, bit_mask).otherwise(0)).alias(name)
            for index, name in enumerate(SIGNATURE_WORDS)
        )
    )


def _meets_min_ratio(value: Column, min_ratio: Fraction, total: Column) -> Column:
    return value * min_ratio.denominator >= total * min_ratio.numerator
