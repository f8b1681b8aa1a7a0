"""Helpers for generating edited benchmark items and computing brute-force similarities."""

import math
import random
from collections import Counter

from tests.llm.texts import random_words
from tillhouse.llm.decontamination import STRIDE, TOLERANCE, OverlapConfig


def make_edited_copy(rng: random.Random, item: list[str], num_edits: int) -> list[str]:
    """Return a synthetic copy with random word substitutions, insertions, deletions and padding."""
    words = list(item)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + num_deleted] = random_words(rng, num_inserted)
    return (
        random_words(rng, rng.randrange(40))
        + words
        + random_words(rng, rng.choice([0, 1, 30]))
    )


def brute_force_similarities(
    texts: list[list[str]],
    items: list[list[str]],
    config: OverlapConfig = OverlapConfig(),
) -> list[dict[int, float]]:
    """For each text, return the best passage similarity of each item that meets the threshold."""

    def make_shingles(words: list[str]) -> list[tuple[str, ...]]:
        return list(
            zip(*(words[i:] for i in range(config.shingle_words)), strict=False)
        )

    item_shingle_sets = [set(make_shingles(item)) for item in items]
    doc_freq = Counter(
        shingle for item_shingles in item_shingle_sets for shingle in item_shingles
    )

    def sum_idf_weights(shingles: set) -> float:
        return math.fsum(
            math.log1p(len(items) / doc_freq[shingle]) for shingle in shingles
        )

    def compute_similarity(text_shingles: list, item_id: int) -> float:
        num_shingles = len(make_shingles(items[item_id]))
        item_shingles = item_shingle_sets[item_id]
        window_size = num_shingles + 2 * (
            math.floor((1 - config.threshold) * num_shingles + TOLERANCE) + STRIDE
        )
        passages = (
            text_shingles[i : i + window_size]
            for i in range(max(len(text_shingles) - window_size, 0) + 1)
        )
        return max(
            sum_idf_weights(item_shingles.intersection(passage)) for passage in passages
        ) / sum_idf_weights(item_shingles)

    def find_matches(text_shingles: list) -> dict[int, float]:
        unique_shingles = set(text_shingles)
        scores = {
            item_id: compute_similarity(text_shingles, item_id)
            for item_id, item_shingles in enumerate(item_shingle_sets)
            if item_shingles & unique_shingles
        }
        return {
            item_id: score
            for item_id, score in scores.items()
            if score >= config.threshold - TOLERANCE
        }

    return [find_matches(make_shingles(text)) for text in texts]
