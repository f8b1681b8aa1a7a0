"""Tests for near-duplicate clustering against an all-pairs edit distance reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import (
    SCHEMA,
    make_documents_df,
    collect_sorted,
    random_words,
    with_extra_columns,
)
from tillhouse.llm import near_duplicates, order_minhash
from tillhouse.llm.alignment import banded_distance, within_edit_distance
from tillhouse.session import create_local_dataframe


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_cluster_ids(texts: list[list[str]]) -> list[int]:
    shingles = [
        [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
        for words in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
        is_candidate = min_id != max_id and not set(left).isdisjoint(right)
        if is_candidate and 5 * edit_distance(left, right) <= max(
            len(left), len(right)
        ):
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def test_banded_distance_matches_full_edit_distance():
    rng = random.Random(6)
    for _ in range(200):
        left, right = (rng.choices(range(1, 9), k=rng.randint(1, 80)) for _ in range(2))
        right = rng.choice([right, left[30:] + left[:30]])
        distance = edit_distance(left, right)
        pair = np.array(left, np.uint64), np.array(right, np.uint64)
        assert (
            banded_distance(*pair, margin=0)
            >= banded_distance(*pair, margin=80)
            == distance
        )
        assert within_edit_distance(*pair, distance) and not within_edit_distance(
            *pair, distance - 1
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    words = random_words(random.Random(7), 400)
    multipliers = order_minhash.permutation_multipliers(400)

    def estimate_similarity(*texts: list[str]) -> float:
        shingle_hashes = (
            order_minhash.hash_shingles(" ".join(text), 5) for text in texts
        )
        return np.equal(
            *(
                order_minhash.compute_sketch(hashes, multipliers, 3)
                for hashes in shingle_hashes
            )
        ).mean()

    assert estimate_similarity(words, words[:360]) == pytest.approx(0.9**3, abs=0.08)
    assert estimate_similarity(words, words[200:] + words[:200]) == pytest.approx(
        0.25, abs=0.08
    )
    assert estimate_similarity(words, words * 2) == pytest.approx(0.125, abs=0.08)


@pytest.mark.parametrize("leaders_find_nothing", [False, True])
def test_clusters_match_all_pairs_reference(spark, monkeypatch, leaders_find_nothing):
    rng = random.Random(8)
    original = random_words(rng, 80)
    boilerplate = random_words(rng, 50)
    edit_chain = [random_words(rng, 70)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, original, rng.randrange(7)) for _ in range(40)),
    ]
    for _ in range(30):
        content = random_words(rng, rng.randrange(4, 30))
        texts.append(rng.choice([content + boilerplate, boilerplate + content]))
    texts += [
        original[40:] + original[:40],
        original * 2,
        *(random_words(rng, 60) for _ in range(5)),
    ]
    rng.shuffle(texts)
    if leaders_find_nothing:
        empty_pairs_df = create_local_dataframe(spark, [], "node bigint, other bigint")
        monkeypatch.setattr(
            near_duplicates, "_pairs_with_leaders", lambda *_: empty_pairs_df
        )

    actual = collect_sorted(
        near_duplicates.label_near_duplicates(
            make_documents_df(spark, map(" ".join, texts))
        )
    )
    expected = reference_cluster_ids(texts)
    assert [row.class_id for row in actual] == expected
    assert [row.class_size for row in actual] == [
        expected.count(cluster_id) for cluster_id in expected
    ]


def test_keeps_one_row_per_cluster_for_edge_cases(spark, as_if_large):
    long_doc = random_words(random.Random(9), 30_000)
    expected_rows = [
        (1, None),
        (4, "?!"),
        (5, "Short, text."),
        (5, "same id"),
        (None, "no id"),
    ]
    expected_rows.append((8, " ".join(long_doc)))
    duplicate_rows = [
        (2, ""),
        (3, " \n"),
        (6, "SHORT text"),
        (None, "short text"),
        *expected_rows[2:5],
    ]
    duplicate_rows.append((9, " ".join(long_doc[500:] + long_doc[:500])))
    docs = with_extra_columns(
        create_local_dataframe(spark, duplicate_rows + expected_rows, SCHEMA),
        "digest",
        "class_id",
        "node",
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df, [(*row, "extra", "extra", "extra") for row in expected_rows]
    )
