"""Tests for SimHash fingerprints, index probing and detection of injected benchmark items."""

import random

import pytest

from tests.llm.overlaps import brute_force_similarities, make_edited_copy
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    random_words,
)
from tillhouse.llm import decontamination, simhash
from tillhouse.llm.decontamination import (
    SEGMENT_WORDS,
    OverlapConfig,
    flag_contamination,
)
from tillhouse.session import create_local_dataframe

BENCHMARK_SCHEMA = "item_id bigint, text string"


def assert_matches_brute_force(spark, texts, items, config=OverlapConfig()) -> list:
    benchmark_df = create_local_dataframe(
        spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    actual = collect_sorted(
        flag_contamination(
            make_documents_df(spark, map(" ".join, texts)), benchmark_df, config
        )
    )
    expected = brute_force_similarities(texts, items, config)
    assert [row.n_items for row in actual] == list(map(len, expected))
    max_similarities = [max(matches.values(), default=0) for matches in expected]
    assert [row.similarity for row in actual] == pytest.approx(max_similarities)
    return actual


def test_fingerprints_match_bitwise_majority(spark):
    rng, widths = random.Random(10), (1, 9, 30)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(40)] + [-1] * 30
    hashes_df = create_local_dataframe(spark, [(hashes,)], "hashes array<bigint>")
    for row in (
        simhash.fingerprint_windows(hashes_df, widths, stride=5)
        .filter("start <= 40")
        .collect()
    ):
        for width, fingerprint in zip(widths, row.fingerprints, strict=True):
            window = hashes[row.start : row.start + width]
            majority_bits = (
                2 * sum(value >> bit & 1 for value in window) > width
                for bit in range(60)
            )
            assert fingerprint == sum(
                is_set << bit for bit, is_set in enumerate(majority_bits)
            )


@pytest.mark.parametrize("radius", [3, 7, 10])
def test_probe_masks_cover_hamming_radius(radius):
    rng = random.Random(11)
    probe_masks = set(simhash.build_probe_masks(radius))
    for _ in range(3_000):
        diff_mask = sum(1 << bit for bit in rng.sample(range(60), radius))
        assert not probe_masks.isdisjoint(
            diff_mask >> shift & 0x7FFF for shift in range(0, 60, 15)
        )


def test_detects_injected_items_without_udfs_or_cross_joins(spark, monkeypatch, capsys):
    rng = random.Random(12)
    short_item = random_words(rng, 5)
    long_item = random_words(rng, 44)
    template = random_words(rng, 14)
    items = [
        short_item,
        long_item,
        *(template + random_words(rng, 2) for _ in range(8)),
    ]
    cases = [
        (random_words(rng, offset) + items[item_id], item_id)
        for offset in range(5)
        for item_id in range(3)
    ]
    cases += [
        ([word.upper() + "!!" for word in long_item] + random_words(rng, 9), 1),
        (random_words(rng, 30_000) + long_item[8:] + random_words(rng, 3), 1),
        (long_item[9:], None),
        (long_item[:22] + random_words(rng, 60) + long_item[22:], None),
        (sorted(long_item), None),
        (template + random_words(rng, 2), None),
    ]
    edited_copies = [
        long_item[:i] + random_words(rng, 1) + long_item[i + i % 2 :]
        for i in range(2, 42)
    ]
    texts = [
        " ".join(words) for words in [*(words for words, _ in cases), *edited_copies]
    ]
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )

    benchmark_df = create_local_dataframe(
        spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    actual = collect_sorted(
        flag_contamination(make_documents_df(spark, texts), benchmark_df)
    )
    assert [row.item_id for row in actual[: len(cases)]] == [
        item_id for _, item_id in cases
    ]
    assert actual[16].similarity == pytest.approx(0.8)
    assert sum(row.contaminated for row in actual[len(cases) :]) >= 0.9 * len(
        edited_copies
    )
    plans = capsys.readouterr().out
    assert not any(
        operator in plans for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_detects_long_items_and_matches_across_segment_boundaries(spark):
    rng = random.Random(14)
    short_item = random_words(rng, 12)
    long_item = random_words(rng, 600)
    filler = random_words(rng, SEGMENT_WORDS)
    texts = [filler[offset:] + short_item + filler for offset in range(1, 12, 3)]
    texts += [
        filler[300:] + long_item[start : start + 481] + filler
        for start in (0, 57, 118, 119)
    ]
    texts.append(long_item * 8)
    benchmark_df = create_local_dataframe(
        spark, enumerate(map(" ".join, [short_item, long_item])), BENCHMARK_SCHEMA
    )
    flagged_df = flag_contamination(
        make_documents_df(spark, map(" ".join, texts)), benchmark_df
    ).drop("text")
    assert [row.item_id for row in collect_sorted(flagged_df)] == [0] * 4 + [1] * 5


def test_handles_edge_cases_with_multi_block_benchmark(spark, as_if_large):
    rng = random.Random(13)
    first, second = (" ".join(random_words(rng, 7)) for _ in range(2))
    items = [
        (3, first),
        (3, first),
        (2, first),
        (None, second),
        (5, None),
        (6, ""),
        (7, "word"),
    ]
    docs = make_documents_df(
        spark, [first, second, first, *EDGE_CASE_TEXTS], "digest", "words", "item_id"
    )
    flagged_df = flag_contamination(
        docs,
        create_local_dataframe(spark, items, BENCHMARK_SCHEMA),
        OverlapConfig(index_bytes=8_000),
    )
    actual = [
        (row.contaminated, row.n_items, row.item_id)
        for row in collect_sorted(flagged_df)
    ]
    assert actual[:3] == [(True, 2, 2), (True, 1, None), (True, 2, 2)]
    assert actual[3:] == [(False, 0, None)] * len(EDGE_CASE_TEXTS)


def test_detects_all_edited_copies_meeting_threshold(spark):
    rng = random.Random(15)
    offsets = [*range(40), *range(SEGMENT_WORDS - 20, SEGMENT_WORDS + 1, 5)]
    items = [random_words(rng, 29) for _ in offsets]
    # The edited copies are synthetic test data.
    texts = [
        random_words(rng, offset)
        + item[:14]
        + ["of"]
        + item[15:]
        + random_words(rng, offset // 8)
        for offset, item in zip(offsets, items, strict=True)
    ]
    extra_items = [random_words(rng, length) for length in (9, 29, 44, 60, 100, 300)]
    texts += [
        make_edited_copy(rng, item, num_edits)
        for item in extra_items * 10
        for num_edits in range(1, 6)
    ]
    items += extra_items
    actual = assert_matches_brute_force(spark, texts, items)
    assert all(row.contaminated for row in actual[: len(offsets)])


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(shingle_words=3, threshold=0.5, radius=0)],
)
def test_scores_reordered_and_repetitive_copies_by_best_passage(spark, overlap):
    rng = random.Random(16)
    vocab = random_words(rng, 3)
    items = [
        random_words(rng, 3),
        random_words(rng, 80),
        random_words(rng, 9) * 6,
        rng.choices(vocab, k=40),
    ]
    # The reordered copies are synthetic test data.
    texts = [rng.choices(vocab, k=400) for _ in range(10)] + items
    for item in items * 30:
        split_pos = rng.randrange(len(item))
        filler = rng.choices(vocab, k=rng.randrange(70))
        texts.append(
            make_edited_copy(rng, item[split_pos:] + filler + item[:split_pos], 1)
        )
    assert_matches_brute_force(spark, texts, items, overlap)


def test_detects_question_without_shared_template(spark):
    rng = random.Random(17)
    template = random_words(rng, 40)
    questions = [random_words(rng, 50) for _ in range(1_000)]
    items = [template + question for question in questions]
    texts = [
        random_words(rng, i % 8) + questions[i] + random_words(rng, i % 3)
        for i in range(24)
    ]
    actual = assert_matches_brute_force(
        spark, [*texts, template, questions[0][:46]], items
    )
    assert [row.item_id for row in actual] == [*range(24), None, None]
    assert actual[0].similarity == pytest.approx(0.858, abs=0.001)

    benchmark_df = create_local_dataframe(
        spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    sizes_df = decontamination._build_weighted_items(
        benchmark_df, OverlapConfig()
    ).select("shortest_copy", "width")
    assert set(sizes_df.collect()) == {(47, 30)}
