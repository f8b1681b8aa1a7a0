"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask PII and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR contains the `documents`, `labels` and `benchmark` tables. Every stage except the last
preserves its input columns, regardless of their names. Null text is treated as empty, rows with
null IDs are processed like any other row, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tillhouse.llm.columns import temp_column_name
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.pii import mask_pii
from tillhouse.llm.quality_classifier import fit_quality_model, score_quality
from tillhouse.llm.queries import (
    DECISION_THRESHOLD,
    load_default_tokenizer,
    read_labels,
)
from tillhouse.scratch import new_scratch_path, workspace
from tillhouse.session import build_session
from tillhouse.sources.inputs import read_input


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop rejected rows, duplicates included."""
    model = fit_quality_model(docs, read_labels(spark, data_dir, "quality"))
    score_col = temp_column_name("score")
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= DECISION_THRESHOLD)
        .drop(score_col)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ID per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item."""
    return drop_contaminated(docs, read_input(spark, data_dir, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`. No rows are dropped."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens`, overwriting any existing columns with those names."""
    encoded_df = load_default_tokenizer(spark).encode(docs)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal),
    ("tokens", tokenize),
]


def write_corpus(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Run all stages on the documents and write the result to a new directory, `output_path`.

    Intermediate results are materialized as Parquet between stages and deleted at the end.
    """
    docs = read_input(spark, data_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, data_dir))
        last_stage(spark, docs, data_dir).write.parquet(output_path)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized corpus to the shared scratch directory and read it back."""
    output_path = new_scratch_path(spark, "corpus")
    write_corpus(spark, data_dir, output_path)
    return spark.read.parquet(output_path)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args()
    write_corpus(build_session("corpus-pipeline"), args.data_dir, args.output)


if __name__ == "__main__":
    main()
