"""Toxicity classifier trained with weak supervision.

1. Lexicons mined from any available labels are added to the seed labeling functions.
2. The labeling functions are applied to the full corpus, and a label model estimates their
   reliability from the vote counts.
3. A bag-of-words logistic regression is fitted to the label model's posteriors. It generalises to
   words that no labeling function covers and is the only model used for scoring.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    exp,
    explode_outer,
    lit,
    posexplode,
    when,
)

from tillhouse.errors import NotConvergedError
from tillhouse.llm.columns import make_batch_udf, make_elementwise_udf, sanitize_text
from tillhouse.llm.label_model import LabelModel, fit_label_model
from tillhouse.llm.sampling import sample_labelled_texts, uniform_hash
from tillhouse.llm.voters import (
    LabelingFunctions,
    extract_distinct_words,
    build_seed_labeling_functions,
)
from tillhouse.scratch import checkpoint, workspace
from tillhouse.session import run_concurrently, create_local_dataframe

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1_000
ROWS_PER_TASK = 10_000
NEUTRAL_WORD = "hello"
# In addition to its word features, each text gets one log2 bucket for its distinct word count.
SIZE_FEATURES = tuple(f"size {bits}" for bits in range(33))


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training the toxicity model.

    `training_rows` limits both the labelled sample used for lexicon mining and the classifier's
    training sample. A word is selected if its likelihood-ratio statistic is at least
    `min_evidence` and at least `min_precision` of the documents containing it are toxic.
    """

    training_rows: int = 30_000
    mined_lexicons: int = 6
    max_words: int = 20_000
    min_evidence: float = 15.0
    min_precision: float = 0.6
    ridge: float = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the labeling functions and label model used to train it."""

    weights: Mapping[str, float]
    intercept: float
    voters: LabelingFunctions
    label_model: LabelModel


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on `documents` and any available `labels` (`doc_id` and `label`, where 1 is toxic).

    Null labels are ignored and the samples are deduplicated. If there are no labels, or even no
    documents, the seed labeling functions are the only source of supervision.
    """
    spark = documents.sparkSession
    sample_size = config.training_rows
    texts = documents.select(sanitize_text("text").alias("text"))
    with workspace(spark) as materialize:
        labelled_df = materialize(
            sample_labelled_texts(documents, labels, sample_size)
            .drop("doc_id")
            .distinct()
        )
        lfs = _with_mined_lexicons(
            build_seed_labeling_functions(),
            _mine_toxic_words(labelled_df, config),
            config,
        )
        label_model = _fit_label_model_from_votes(lfs, texts, labelled_df)
        sample_df = texts.filter(
            uniform_hash("text") * documents.count() < sample_size
        ).distinct()
        # Add each lexicon word and a neutral counterexample so that unsampled words get a weight.
        lexicon_words = sorted(lfs.words)
        synthetic_rows = zip(lexicon_words + [NEUTRAL_WORD] * len(lexicon_words))
        sample_df = sample_df.union(
            create_local_dataframe(spark, synthetic_rows, "text string")
        )
        training_df = materialize(
            sample_df.withColumn("label", _predict_posterior(lfs, label_model))
        )
        vocabulary = sorted(
            {*lexicon_words, *_mine_toxic_words(training_df, config), *SIZE_FEATURES}
        )
        return ToxicityModel(
            *_fit_linear_classifier(training_df, vocabulary, config), lfs, label_model
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add `output_col`, the probability that each row's full text is toxic, without a shuffle.

    The score depends only on the text. Null and empty texts are scored as texts with no words.
    """
    weights = dict(model.weights)

    def sum_feature_weights(text: str) -> float:
        return math.fsum(
            weights[feature] for feature in weights.keys() & _extract_features(text)
        )

    margin = (
        make_elementwise_udf(sum_feature_weights, "double")(sanitize_text("text"))
        + model.intercept
    )
    return documents.withColumn(output_col, 1 / (1 + exp(-margin)))


def _extract_features(text: str) -> set[str]:
    features = extract_distinct_words(text)
    features.add(SIZE_FEATURES[len(features).bit_length()])
    return features


def _mine_toxic_words(texts: DataFrame, config: ToxicityTrainingConfig) -> list[str]:
    """Return words associated with a high `label` (hard or soft), most significant first."""
    base_rate = texts.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return []
    words = make_elementwise_udf(
        lambda text: list(extract_distinct_words(text)), "array<string>"
    )("text")
    occurrences = texts.select("label", words.alias("words")).select(
        "label", explode_outer("words")
    )
    occurrences = occurrences.toDF("label", "word").dropna().groupBy("word")
    precision = col("precision")
    doc_count = col("documents")
    kl_divergence = _x_log_ratio(precision, base_rate) + _x_log_ratio(
        1 - precision, 1 - base_rate
    )
    significant_words = (
        occurrences.agg(avg("label").alias("precision"), count("*").alias("documents"))
        .filter(precision >= max(config.min_precision, base_rate))
        .select("word", (2 * doc_count * kl_divergence).alias("evidence"))
        .filter(col("evidence") >= config.min_evidence)
        .orderBy(desc("evidence"), "word")
    )
    return [row.word for row in significant_words.take(config.max_words)]


def _x_log_ratio(observed: Column, expected: float) -> Column:
    return when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _with_mined_lexicons(
    lfs: LabelingFunctions, words: list[str], config: ToxicityTrainingConfig
) -> LabelingFunctions:
    num_lexicons = min(config.mined_lexicons, len(words))
    mined = {
        f"mined_{index}": frozenset(words[index::num_lexicons])
        for index in range(num_lexicons)
    }
    return LabelingFunctions({**lfs.lexicons, **mined}, lfs.patterns)


def _fit_label_model_from_votes(
    lfs: LabelingFunctions, texts: DataFrame, labelled_df: DataFrame
) -> LabelModel:
    """Fit the label model to the counts of each distinct vote pattern.

    The number of labeling functions bounds the number of collected rows. Labelled documents are
    reweighted to match the corpus's total weight, which aligns the latent class with the labels.
    """
    votes_col = make_elementwise_udf(lfs.votes, "array<boolean>")("text").alias("votes")

    def count_vote_patterns(df: DataFrame, label: Column) -> list[tuple]:
        votes_df = df.select(votes_col, label.cast("double").alias("label"))
        return sorted(votes_df.groupBy("votes", "label").count().collect())

    corpus_counts, labelled_counts = run_concurrently(
        texts.sparkSession,
        lambda: count_vote_patterns(texts, lit(math.nan)),
        lambda: count_vote_patterns(labelled_df, col("label")),
    )
    pattern_counts = [*corpus_counts, *labelled_counts]
    votes = np.array([row["votes"] for row in pattern_counts], int).reshape(
        -1, len(lfs.names)
    )
    labels, weights = (
        np.array([row[1:] for row in pattern_counts], float).reshape(-1, 2).T
    )
    weights[len(corpus_counts) :] *= weights[: len(corpus_counts)].sum() / max(
        weights[len(corpus_counts) :].sum(), 1
    )
    model = fit_label_model(votes, weights, labels)
    log.info("%.1f%% of the documents seem toxic", 100 * model.prevalence)
    return model


def _predict_posterior(lfs: LabelingFunctions, model: LabelModel) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        votes = np.array([lfs.votes(text.as_py()) for text in texts], int)
        return pa.array(model.posterior(votes.reshape(-1, len(lfs.names))))

    return make_batch_udf(predict_batch, "double")("text")


def _fit_linear_classifier(
    training_df: DataFrame, vocabulary: list[str], config: ToxicityTrainingConfig
) -> tuple[dict[str, float], float]:
    """Fit a logistic regression to soft labels and return its weights and intercept.

    Each text yields a positive example weighted by its posterior and a negative example weighted
    by the complement. Duplicate examples are merged by summing their weights.
    """
    vocab_set = frozenset(vocabulary)
    features = make_elementwise_udf(
        lambda text: sorted(vocab_set & _extract_features(text)), "array<string>"
    )("text")
    weighted_labels = posexplode(array(1 - col("posterior"), "posterior")).alias(
        "label", "weight"
    )
    examples = checkpoint(
        training_df.select(features.alias("present"), col("label").alias("posterior"))
        .select("present", weighted_labels)
        .groupBy("present", "label")
        .agg(F.sum("weight").alias("weight"))
        .coalesce(math.ceil(config.training_rows / ROWS_PER_TASK))
    )
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "present", "features")
    model = LogisticRegression(
        weightCol="weight",
        family="binomial",
        regParam=config.ridge / training_df.count(),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    ).fit(vectorizer.transform(examples))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise NotConvergedError(
            f"the toxicity classifier needs over {MAX_ITERATIONS} iterations"
        )
    log.info("the classifier took %d iterations", model.summary.totalIterations)
    weights = model.coefficients.toArray().tolist()
    return dict(zip(vocabulary, weights, strict=True)), model.intercept
