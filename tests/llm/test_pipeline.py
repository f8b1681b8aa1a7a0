"""Tests for the full pipeline on the sample corpus and each stage on edge-case and empty input."""

import re
from functools import partial

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_TEXTS, with_extra_columns
from tillhouse.session import run_concurrently, create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_pipeline_applies_all_stages(spark, corpus_dir, corpus):
    actual = corpus_pipeline.run(spark, corpus_dir).toPandas()
    benchmark_items = pd.read_parquet(f"{corpus_dir}/benchmark.parquet").text
    is_contaminated = corpus.text.map(
        lambda text: any(item in text for item in benchmark_items)
    )
    is_duplicate = corpus.sort_values("doc_id").text.duplicated()
    is_retained = corpus.doc_id.isin(actual.doc_id)

    assert not is_retained[is_contaminated | is_duplicate | (corpus.quality == 0)].any()
    assert (
        is_retained[~is_contaminated & ~is_duplicate & (corpus.quality == 1)].mean()
        > 0.9
    )
    assert not any(re.search(r"\w@\w+\.\w", text) for text in actual.text)
    assert actual.text.str.contains("<EMAIL>").any()
    assert list(actual.n_chars) == list(actual.text.map(len))
    assert list(actual.n_tokens) == list(actual.token_ids.map(len))


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_stages_preserve_input_columns(spark, data_root, texts):
    rows = [(i % 3 or None, text, None, None, None) for i, text in enumerate(texts)]
    docs = with_extra_columns(
        create_local_dataframe(spark, rows * 2, DOCUMENT_SCHEMA),
        "score",
        "digest",
        "class_id",
        "spans",
    )
    docs, data_dir = docs.coalesce(2), str(data_root / "sf0.001")

    def assert_preserves_columns(stage) -> None:
        result_df = stage(spark, docs, data_dir)
        assert result_df.drop("token_ids", "n_tokens").dtypes == docs.dtypes
        assert {row[5:9] for row in result_df.collect()} <= {("extra",) * 4}

    run_concurrently(
        spark,
        *(
            partial(assert_preserves_columns, stage)
            for _, stage in corpus_pipeline.STAGES
        ),
    )
