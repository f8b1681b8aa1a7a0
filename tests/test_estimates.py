"""Tests that approximations and samples stay within their documented error bounds."""

import math

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, get_reference_rows
from tillhouse.plans import rfm, segments, trends
from tillhouse.queries import customers, sales


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def test_approx_rfm_boundaries_are_close_to_exact_quantiles(
    spark, data_dir, as_if_large
):
    scores = customers.approx_rfm_scores(spark, data_dir)
    exact = get_reference_rows(
        "rfm_measures", data_dir, "SELECT * EXCLUDE (last_purchase) FROM stated"
    )
    assert_same_rows(scores.select("customer_id", *rfm.MEASURE_COLUMNS), exact)
    scores = scores.withColumn("recency_score", 6 - col("recency_score")).toPandas()
    rank_tolerance = 0.005 * len(scores) + 2
    for measure in rfm.MEASURE_COLUMNS:
        values = sorted(scores[measure])
        buckets = scores[f"{measure}_score"]
        for quintile in rfm.INNER_EDGES:
            boundary = scores[measure][buckets <= quintile].max()
            position = quintile * (len(values) - 1) / 5
            assert boundary >= values[math.floor(position - rank_tolerance)]
            assert boundary <= values[math.ceil(position + rank_tolerance)]
            assert scores[measure][buckets > quintile].min() > boundary


def test_approx_distinct_buyers_and_orders_are_within_tolerance(spark, data_dir):
    count_sql = """
        SELECT country, period, count(*), count(DISTINCT customer_id), count(DISTINCT invoice)
        FROM stated GROUP BY ALL
    """
    exact = {
        row[:2]: row[2:]
        for row in get_reference_rows("sales_by_period", data_dir, count_sql)
    }
    result = sales.approx_distinct_buyers(spark, data_dir).collect()
    estimated = {row[:2]: row[2:] for row in result}
    assert estimated.keys() == exact.keys()
    for key, (line_count, *distinct_counts) in exact.items():
        assert estimated[key][0] == line_count
        assert estimated[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_sketch_estimates_ignore_row_order_and_duplicates(spark, configure):
    def estimate_counts(ids) -> list:
        timestamp_expr = "TIMESTAMP_NTZ '2024-01-10' AS invoicedate"
        lines = ids.selectExpr(
            "id AS customer_id", "string(id) AS invoice", timestamp_expr
        )
        countries = ids.distinct().selectExpr("id AS customer_id", "'Spain' AS country")
        sketches = trends.build_buyer_sketches(lines, countries)
        return (
            trends.estimate_distinct_buyers(sketches)
            .select("customers", "orders")
            .collect()
        )

    configure("spark.sql.shuffle.partitions", 1)
    asc_ids = spark.range(0, 30_000, 1, 1)
    desc_ids = spark.range(29_999, -1, -1, 1)
    assert (
        estimate_counts(asc_ids)
        == estimate_counts(desc_ids)
        == estimate_counts(desc_ids.union(asc_ids))
    )


def test_approx_best_sellers_are_complete_and_within_tolerance(spark, data_dir):
    count_sql = "SELECT stockcode, count(*) FROM stated WHERE stockcode IS NOT NULL GROUP BY ALL"
    exact = dict(get_reference_rows("sales", data_dir, count_sql))
    total = sum(exact.values())
    result = sales.approx_best_sellers(spark, data_dir).collect()
    assert {code for code in exact if exact[code] >= 0.002 * total} <= {
        row[0] for row in result
    }
    for code, line_count, total_lines in result:
        assert exact[code] >= 0.001 * total and total_lines == total
        assert abs(line_count - exact[code]) <= 0.0005 * total


def test_control_group_is_unbiased_deterministic_ten_percent_sample(spark, as_if_large):
    segment_expr = "CASE WHEN id < 3 THEN 'tiny' WHEN id < 30 THEN 'small' ELSE 'large' END AS segment"
    scores = spark.range(4_030).selectExpr("id AS customer_id", segment_expr)
    control_group = segments.assign_control_group(scores).where("in_control")
    assert dict(control_group.groupBy("segment").count().collect()) == {
        "small": 3,
        "large": 400,
    }
    assert 160 < control_group.where("customer_id >= 2030").count() < 240
    assert_same_rows(
        segments.assign_control_group(scores.repartition(3)).where("in_control"),
        control_group,
    )
    assert (
        segments.assign_control_group(scores, seed=7).intersect(control_group).count()
        < 100
    )
