"""Queries that run each corpus operator on a full input table, given `(spark, data_dir)`."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from tillhouse.llm import quality_rules
from tillhouse.llm.bpe import Tokenizer
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.html_content import extract_main_text
from tillhouse.llm.language import UNDETERMINED, fit_dictionaries, identify_language
from tillhouse.llm.near_duplicates import label_near_duplicates
from tillhouse.llm.pii import BASIC_KINDS, detect_pii
from tillhouse.llm.quality_classifier import fit_quality_model, score_quality
from tillhouse.llm.sampling import in_fold
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.llm.urls import UrlRule, apply_url_rules
from tillhouse.sources.inputs import read_input

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3
SITE_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the multilingual tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return Tokenizer(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col`, aliased to `label`, from the labels table."""
    return read_input(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenized = load_default_tokenizer(spark).round_trip(
        read_input(spark, data_dir, "documents")
    )
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    documents = read_input(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_quality_model(
        documents, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(documents, model), held_out)


def url_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching site rule and allow/block verdict."""
    results = apply_url_rules(read_input(spark, data_dir, "pages"), SITE_RULES)
    return results.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as representative."""
    labelled = label_near_duplicates(read_input(spark, data_dir, "documents"))
    is_representative = col("doc_id").eqNullSafe(col("class_id")).alias("kept")
    return labelled.select("doc_id", "class_id", "class_size", is_representative)


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four basic kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detect_pii(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASIC_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASIC_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = extract_main_text(read_input(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, a too-short-or-repetitive flag, and whether it is kept."""
    documents = read_input(spark, data_dir, "documents")
    rules = quality_rules.optimize_rule_order(documents, counts=REPORTED_COUNTS)
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    too_short = n_words < quality_rules.MIN_WORDS
    repetitive = 100 * n_repeat_words > quality_rules.MAX_REPEAT_PERCENT * n_words
    return quality_rules.apply_rules(documents, rules, REPORTED_COUNTS).select(
        "doc_id",
        *REPORTED_COUNTS,
        (too_short | repetitive).alias("base_failed"),
        "kept",
    )


def detected_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with the margin as `score` and a low-margin flag.

    A quarter of the documents are held out when fitting the dictionaries.
    """
    documents = read_input(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    return identify_language(
        documents, fit_dictionaries(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("closest").alias("lang_pred"),
        col("margin").alias("score"),
        (col("language") == UNDETERMINED).alias("rejected"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    documents = read_input(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit_toxicity_model(
        documents, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(score_toxicity(documents, model), held_out)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and closest match."""
    tables = (read_input(spark, data_dir, name) for name in ("documents", "benchmark"))
    flagged = flag_contamination(*tables)
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "similarity")


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
