"""Quality classifier using gradient-boosted trees over document-level text features."""

import logging
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from tillhouse.llm.columns import make_batch_udf, make_elementwise_udf, sanitize_text
from tillhouse.llm.measures import TextMetrics
from tillhouse.llm.sampling import collect_sample, sample_labelled_texts

log = logging.getLogger(__name__)

MAX_TRAINING_ROWS = 50_000

FEATURES: dict[str, Callable[[TextMetrics], float]] = {
    "words": lambda m: m.n_words,
    "word_length": lambda m: m.per_word(m.word_chars),
    "lines_per_word": lambda m: m.per_word(len(m.lines)),
    "symbols_per_word": lambda m: m.per_word(m.n_symbols),
    "stops_per_word": lambda m: m.per_word(m.char_counts.get(".", 0)),
    "commas_per_word": lambda m: m.per_word(m.char_counts.get(",", 0)),
    "exclamations_per_word": lambda m: m.per_word(m.char_counts.get("!", 0)),
    "letter_share": lambda m: m.char_share(str.isalpha),
    "capital_share": lambda m: m.char_share(str.isupper),
    "digit_share": lambda m: m.char_share(str.isdigit),
    "distinct_word_share": lambda m: m.per_word(len(m.word_counts)),
    "top_word_share": lambda m: m.top_word_share,
    "stutter_share": lambda m: m.stutter_share,
    "dup_line_char_share": lambda m: m.dup_line_char_share,
    "sentence_line_share": lambda m: m.line_share(
        lambda line: line.endswith((".", "?", "!"))
    ),
    "compression": lambda m: m.compression,
}


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train on up to `training_rows` documents using `labels` (`doc_id`, and `label` 1 for good).

    Features are extracted on the executors, and only the sample's features are collected. Null
    labels are ignored. If there are no labels, every text scores 0.5 and a warning is logged.
    """
    sample = sample_labelled_texts(documents, labels, training_rows)
    features = make_elementwise_udf(_extract_features, "array<double>")("text").alias(
        "features"
    )
    table = collect_sample(sample.select("label", features), training_rows)
    if not table.num_rows:
        log.warning("no document has a quality label, so all will score 0.5")
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_boosted_trees(feature_matrix, table["label"].to_numpy(), params)


def score_quality(
    documents: DataFrame, model: TreeEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add `output_col`, the probability that each row's text is high quality, without a shuffle.

    The score depends only on the text. Null and empty texts are scored as texts with no words.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        feature_matrix = np.array(
            [_extract_features(text.as_py()) for text in texts]
        ).reshape(-1, len(FEATURES))
        return pa.array(model.probabilities(feature_matrix))

    return documents.withColumn(
        output_col, make_batch_udf(score_batch, "double")(sanitize_text("text"))
    )


def _extract_features(text: str) -> list[float]:
    metrics = TextMetrics(text)
    return [feature(metrics) for feature in FEATURES.values()]
