"""Tests for the quality classifier on held-out labels and the rule cascade against reference counts."""

import random
import re
import zlib
from collections import Counter
from itertools import batched

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    random_words,
)
from tillhouse.llm import queries
from tillhouse.llm.boosting import fit_boosted_trees, sigmoid
from tillhouse.llm.quality_classifier import fit_quality_model, score_quality
from tillhouse.llm.quality_rules import (
    RULES,
    apply_rules,
    find_cheapest_order,
    optimize_rule_order,
)
from tillhouse.llm.sampling import bounded_sample
from tillhouse.session import create_local_dataframe

LABEL_SCHEMA = "doc_id bigint, label int"


def test_boosted_trees_learn_xor_and_match_reference_traversal():
    features = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.4)).astype(int)
    model = fit_boosted_trees(features[:2_000], labels[:2_000])
    assert (
        (model.probabilities(features[2_000:]) > 0.5) == labels[2_000:]
    ).mean() > 0.97

    def get_leaf_value(row: np.ndarray, tree: int) -> float:
        node = 0
        num_internal_nodes = model.features.shape[1]
        while node < num_internal_nodes:
            goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
            node = 2 * node + (2 if goes_right else 1)
        return model.leaves[tree, node - num_internal_nodes]

    leaf_sums = [
        sum(get_leaf_value(row, tree) for tree in range(len(model.leaves)))
        for row in features[:20]
    ]
    assert model.probabilities(features[:20]) == pytest.approx(
        sigmoid(model.base + np.array(leaf_sums))
    )


def test_predicts_held_out_labels(spark, corpus_dir, corpus):
    predictions = queries.quality_scores(spark, corpus_dir).toPandas().merge(corpus)
    assert len(predictions) == len(corpus) and predictions.score.between(0, 1).all()
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    eval_set = predictions[predictions.held_out].dropna(subset="quality")
    assert (eval_set.predicted == eval_set.quality).mean() > 0.95


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0), (4, 1), (4, 1), (5, None), (None, 1)]]
)
def test_scores_edge_case_texts(spark, labels):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS, "score", "label")
    model = fit_quality_model(docs, create_local_dataframe(spark, labels, LABEL_SCHEMA))
    scores = [row.score for row in collect_sorted(score_quality(docs, model))]
    assert all(0 < score < 1 for score in scores)
    assert scores[0] == scores[1] and (labels or set(scores) == {0.5})
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5_000, 1, n), 200, "id").collect() for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 200


def reference_counts(text: str) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    line_counts = Counter(
        line for line in text.split("\n") if re.search(word_pattern, line)
    )
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        line_counts.total() - len(line_counts),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "é|", "\n", "\r\n", "\u00a0", "\v", "b "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9]
    result_df = apply_rules(
        make_documents_df(spark, texts, "kept", "n_words"),
        counts=queries.REPORTED_COUNTS,
    )
    for row, text in zip(collect_sorted(result_df), texts, strict=True):
        assert tuple(row[name] for name in queries.REPORTED_COUNTS) == reference_counts(
            text or ""
        )


def test_reports_failed_rule_and_keeps_same_rows_after_reordering(spark):
    words = random_words(random.Random(3), 60)
    text_by_failed_rule = {
        None: " ".join(words),
        "too_short": None,
        "repeated_passages": " ".join(words[:10] * 6),
        "symbols": "### ".join(words),
        "word_length": " ".join(word * 4 for word in words),
        "few_letters": " ".join(map(str, range(1_000, 1_060))),
        "shouting": " ".join(words).upper(),
        "bullet_lines": "\n".join(" ".join(["•", *line]) for line in batched(words, 5)),
        "ellipsis_lines": "...\n".join(words),
    }
    docs = make_documents_df(spark, text_by_failed_rule.values())
    assert [row.rejected_by for row in collect_sorted(apply_rules(docs))] == list(
        text_by_failed_rule
    )
    reordered_df = apply_rules(docs, optimize_rule_order(docs))
    assert [row.kept for row in collect_sorted(reordered_df)] == [
        rule is None for rule in text_by_failed_rule
    ]
    assert list(optimize_rule_order(make_documents_df(spark, []))) == list(RULES)


def test_orders_rules_by_marginal_rejections_per_cost():
    costs = {"idle": 1.0, "dear": 100.0, "echo": 3.0, "sharp": 2.0}
    failure_counts = {
        frozenset({"sharp", "echo", "dear"}): 50,
        frozenset({"dear"}): 40,
        frozenset(): 10,
    }
    assert find_cheapest_order(costs, failure_counts) == [
        "sharp",
        "dear",
        "idle",
        "echo",
    ]


def test_rules_short_circuit_on_first_failure(spark):
    rules = {"first": lambda metrics: True, "second": lambda metrics: 1 / 0}
    assert (
        apply_rules(make_documents_df(spark, ["text"]), rules).first().rejected_by
        == "first"
    )


def test_rules_agree_with_sample_labels(spark, corpus_dir, corpus):
    actual = queries.quality_rule_results(spark, corpus_dir).toPandas().merge(corpus)
    assert not (actual.kept & actual.base_failed).any()
    eval_set = actual[~actual.base_failed].dropna(subset="quality")
    assert (eval_set.kept == eval_set.quality).mean() > 0.98
