"""Tests for language identification on held-out documents and edge cases."""

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    with_extra_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.language import fit_dictionaries, identify_language
from tillhouse.session import create_local_dataframe

ENGLISH = "the children walked through the quiet village and talked about the weather"
GERMAN = "die kinder gingen durch das stille dorf und sprachen über das wetter"


def test_identifies_language_of_held_out_documents(spark, corpus_dir, corpus):
    predictions = queries.detected_languages(spark, corpus_dir).toPandas().merge(corpus)
    assert len(predictions) == len(corpus) and predictions.score.between(0, 1).all()
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.97


def test_handles_edge_cases_in_training_and_inference(spark):
    train_data = [
        (1, "en", ENGLISH),
        (1, "en", ENGLISH),
        (None, "de", GERMAN),
        (3, None, "bonjour"),
    ]
    train_data += [(4, "xx", None), (5, "xx", "123")]
    train_data = create_local_dataframe(
        spark, train_data, "doc_id bigint, lang string, text string"
    )
    dictionaries = fit_dictionaries(with_extra_columns(train_data, "count", "passage"))
    assert list(dictionaries) == ["en", "de"]

    docs = make_documents_df(
        spark, ["DURCH DAS STILLE DORF!!", *EDGE_CASE_TEXTS], "closest", "margin"
    )
    german_row, *edge_case_rows = collect_sorted(identify_language(docs, dictionaries))
    assert german_row.language == "de"
    assert [row.closest == "und" for row in edge_case_rows] == [True] * 4 + [False] * 4
    assert fit_dictionaries(train_data.limit(0)) == {}
    assert {row.closest for row in identify_language(docs, {}).collect()} == {"und"}


def test_language_is_undetermined_when_margin_is_low(spark):
    identical_dictionaries = {"en": ENGLISH.encode(), "twin": ENGLISH.encode()}
    row = identify_language(
        make_documents_df(spark, [ENGLISH]), identical_dictionaries
    ).first()
    assert (row.closest, row.margin, row.language) == ("en", 0, "und")
    assert (
        identify_language(
            make_documents_df(spark, [ENGLISH]), {"en": identical_dictionaries["en"]}
        )
        .first()
        .margin
        > 0.3
    )
