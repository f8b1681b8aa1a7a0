"""Tests for the label model on simulated labeling functions and toxicity scores on held-out labels."""

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.label_model import fit_label_model
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.llm.voters import build_seed_labeling_functions
from tillhouse.session import create_local_dataframe
from tillhouse.sources.inputs import read_input

# Synthetic toxic text for testing.
TOXIC_TEXT = "You are such an idiot, a stupid and worthless loser. Shut up, f**k."


def test_label_model_learns_accuracies_and_correlation_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(60_000) < 0.2
    true_positive_rates = np.array([0.7, 0.6, 0.5, 0.6, 0.7, 0.5])
    votes = rng.random((len(is_toxic), 6)) < np.where(
        is_toxic[:, None], true_positive_rates, 0.05
    )
    correlated_votes = votes[:, 5] ^ (rng.random(len(is_toxic)) < 0.03)
    vote_patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]).astype(int),
        axis=0,
        return_counts=True,
    )
    model = fit_label_model(
        vote_patterns, counts.astype(float), np.full(len(vote_patterns), np.nan)
    )

    assert model.prevalence == pytest.approx(0.2, abs=0.02)
    assert model.parents[6] == 5 or model.parents[5] == 6
    assert model.rates[:, 0, 0] == pytest.approx([0.05, 0.7], abs=0.03)
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 0, 1, 1], [0, 1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 < 0.3 < independent_posterior


def test_predicts_held_out_labels_across_languages(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_input(spark, data_dir, "labels")
    predictions = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    predictions = predictions.toPandas()
    # Some low-quality texts are labeled toxic even though they no longer contain abusive words.
    assert (
        predictions.predicted[
            (predictions.toxic == 1) & (predictions.quality == 1)
        ].mean()
        > 0.97
    )
    assert predictions.predicted[predictions.toxic == 1].mean() > 0.9
    assert predictions.predicted[predictions.toxic == 0].mean() < 0.01


def test_seed_labeling_functions_fire_on_toxic_text():
    labeling_functions = build_seed_labeling_functions()
    fired = {
        name
        for name, vote in zip(
            labeling_functions.names, labeling_functions.votes(TOXIC_TEXT), strict=True
        )
        if vote
    }
    lexicon_based = {"several_hits", "dense_hits", "insults", "contempt"}
    assert fired == lexicon_based | {"name_calling", "dismissal", "masked_swearing"}


@pytest.mark.parametrize("texts", [[], [TOXIC_TEXT, *EDGE_CASE_TEXTS]])
def test_scores_with_only_seed_labeling_functions(spark, texts):
    invalid_labels_df = create_local_dataframe(
        spark, [(0, None), (None, 1)], "doc_id bigint, label int"
    )
    model = fit_toxicity_model(
        make_documents_df(spark, texts, "label", "votes"), invalid_labels_df
    )
    scored_df = score_toxicity(
        make_documents_df(spark, [TOXIC_TEXT, *EDGE_CASE_TEXTS], "score"), model
    )
    toxic_score, *non_toxic_scores = (row.score for row in collect_sorted(scored_df))
    assert toxic_score > 0.5 > max(non_toxic_scores) and min(non_toxic_scores) >= 0
    assert non_toxic_scores[0] == non_toxic_scores[1]
