"""Test quintile scoring against pandas and on edge cases such as ties and boundary values."""

import random
from datetime import date

import pandas as pd
import pytest

from tests.samples import SAMPLE_LINES, make_lines_df
from tillhouse.errors import TiedQuintilesError
from tillhouse.operators import ordering
from tillhouse.plans import rfm, star
from tillhouse.plans.cleaning import clean_transactions
from tillhouse.session import create_local_dataframe

MEASURES_SCHEMA = (
    "customer_id bigint, recency bigint, frequency bigint, monetary double"
)


def score_values(spark, values: list[int]) -> list:
    """Score one customer per value, using it for both recency and monetary, with frequency 1."""
    rows = [
        (customer_id, value, 1, float(value))
        for customer_id, value in enumerate(values)
    ]
    return (
        rfm.score_customers(create_local_dataframe(spark, rows, MEASURES_SCHEMA))
        .orderBy("customer_id")
        .collect()
    )


@pytest.mark.parametrize("customers", [52, 53, 54, 55, 56])
@pytest.mark.parametrize("top_list", [0, ordering.TOP_LIST_ROWS])
def test_scores_match_pandas_qcut(spark, as_if_large, monkeypatch, customers, top_list):
    monkeypatch.setattr(ordering, "TOP_LIST_ROWS", top_list)
    rng = random.Random(customers)
    rows = [
        (customer_id, rng.randrange(40), rng.randrange(3), rng.randrange(90) / 4)
        for customer_id in range(customers)
    ]
    scores = rfm.score_customers(
        create_local_dataframe(spark, rows, MEASURES_SCHEMA)
    ).toPandas()
    scores = scores.sort_values(["frequency", "customer_id"], ignore_index=True)
    assert list(scores.recency_score) == list(
        5 - pd.qcut(scores.recency, 5, labels=False)
    )
    assert list(scores.frequency_score) == list(
        1 + pd.qcut(scores.index, 5, labels=False)
    )
    assert list(scores.monetary_score) == list(
        1 + pd.qcut(scores.monetary, 5, labels=False)
    )


@pytest.mark.parametrize(
    ("values", "buckets"),
    [
        ([1, 2], [1, 5]),
        ([1, 2, 3, 4, 5, 6], [1, 1, 2, 3, 4, 5]),
        ([1, 2, 2, 3, 4, 5, 6, 7, 8, 9], [1, 1, 1, 2, 3, 3, 4, 4, 5, 5]),
        ([], []),
    ],
)
def test_boundary_value_falls_in_lower_bucket(spark, values, buckets):
    assert [row.monetary_score for row in score_values(spark, values)] == buckets


def test_frequency_ties_are_broken_by_customer_id(spark):
    assert [row.frequency_score for row in score_values(spark, list(range(7)))] == [
        1,
        1,
        2,
        3,
        4,
        5,
        5,
    ]


@pytest.mark.parametrize("values", [[1], [1, 1, 1, 1, 2], [1, 2, 3, 4, 5, 5]])
def test_scoring_raises_on_duplicate_quintile_edges(spark, values):
    with pytest.raises(TiedQuintilesError, match="recency"):
        score_values(spark, values)


def test_compute_quintile_edges_flags_duplicates_without_raising(spark):
    rows = [(customer_id, 1 + customer_id // 4, 1, 2.5) for customer_id in range(5)]
    edges = rfm.compute_quintile_edges(
        create_local_dataframe(spark, rows, MEASURES_SCHEMA)
    ).where("measure = 'recency'")
    edges = edges.orderBy("edge_no").collect()
    assert [row.edge for row in edges] == pytest.approx([1, 1, 1, 1, 1.2, 2])
    assert [row.repeated for row in edges] == [False, True, True, True, False, False]


@pytest.mark.parametrize(
    ("run_date", "date_id", "dates"),
    [(date(2020, 2, 29), 3, 11), (date(2019, 1, 1), 12, 12)],
)
def test_run_date_uses_existing_or_next_date_id(spark, run_date, date_id, dates):
    dim_date_df = star.dim_date(
        clean_transactions(make_lines_df(spark, SAMPLE_LINES)), run_date
    )
    assert dim_date_df.count() == dates
    assert (
        star.with_snapshot_id(spark.range(1), dim_date_df, run_date).first()[1]
        == date_id
    )
