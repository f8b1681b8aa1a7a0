"""Tests for row-level functions: cleaning rules, money, dates, RFM scores and cell parsing."""

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.samples import SAMPLE_LINES, Line, at, make_lines_df, write_rows
from tillhouse.errors import MissingColumnsError
from tillhouse.functions import cells, dates, money, rules, scores
from tillhouse.plans import cleaning
from tillhouse.schemas import LINE_SCHEMA
from tillhouse.session import create_local_dataframe


def evaluate(spark, expression, rows, schema) -> list:
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_rejection_reason_uses_first_matching_rule(spark):
    cases = [
        (Line(), None),
        (Line(invoice=None), None),
        (Line(invoice="c12"), None),
        (Line(invoice=" C12"), None),
        (Line(invoice="C12"), "cancelled"),
        (Line(invoice="C12", quantity=-1), "bad_quantity"),
        (Line(quantity=0, price=0.0, customer_id=None), "no_customer"),
        *((Line(quantity=value), "bad_quantity") for value in (None, 0, -1)),
        *((Line(price=value), "bad_price") for value in (None, 0.0, -1.0, nan, inf)),
        *(
            (Line(customer_id=value), "no_customer")
            for value in (nan, inf, -inf, 2.0**63)
        ),
    ]
    lines, reasons = zip(*cases, strict=True)
    assert evaluate(spark, rules.rejection_reason(), lines, LINE_SCHEMA) == list(
        reasons
    )


def test_customer_ids_are_truncated_toward_zero(spark):
    lines = make_lines_df(
        spark, [Line(customer_id=value) for value in (12.9, -12.9, 5e10)]
    )
    sales = cleaning.clean_transactions(lines)
    assert [row.customer_id for row in sales.collect()] == [12, -12, 50_000_000_000]


def test_cleaning_is_idempotent(spark):
    sales = cleaning.clean_transactions(make_lines_df(spark, SAMPLE_LINES))
    assert sales.count() == 12
    assert_same_rows(cleaning.clean_transactions(sales), sales)


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="price, country"):
        cleaning.clean_transactions(
            make_lines_df(spark, SAMPLE_LINES).drop("price", "country")
        )


def test_nan_is_rejected_even_when_parquet_statistics_omit_it(spark, tmp_path):
    for name in ("price", "customer_id"):
        write_rows(
            tmp_path / f"{name}.parquet", [Line(), Line(**{name: nan})], LINE_SCHEMA
        )
    rejected = cleaning.rejected_lines(spark.read.parquet(str(tmp_path)))
    assert sorted(row.reason for row in rejected.collect()) == [
        "bad_price",
        "no_customer",
    ]


def test_amounts_round_half_up_to_four_places(spark):
    rng = random.Random(1)
    amounts = [rng.uniform(-1, 1) * 10 ** rng.randrange(-5, 14) for _ in range(3_000)]
    amounts += [rng.randrange(-(10**9), 10**9) * 5 / 100_000 for _ in range(3_000)]
    amounts += [
        1e9,
        -1e9,
        999_999_999.99996,
        -999_999_999.99996,
        0.00005,
        -0.00005,
        1e20,
    ]
    expected = [
        Decimal(repr(x)).quantize(Decimal("0.0001"), ROUND_HALF_UP) for x in amounts
    ]
    df = create_local_dataframe(spark, enumerate(amounts), "id int, x double")
    assert_same_rows(df.groupBy("id").agg(money.decimal_sum("x")), enumerate(expected))
    assert (
        df.agg(money.decimal_sum("x"), F.sum(money.to_decimal("x"))).first()
        == (sum(expected),) * 2
    )


def test_money_sum_avoids_floating_point_error(spark):
    assert evaluate(
        spark, money.money_sum("x"), zip([1e16, 0.1, 0.2, -1e16]), "x double"
    ) == [0.3]
    assert evaluate(spark, money.money_sum("x"), [], "x double") == [0.0]


@pytest.mark.parametrize("amount", ["double('inf')", "1e29", "-1e40"])
def test_out_of_range_amount_raises_clear_error(spark, amount):
    df = spark.sql(f"SELECT explode(array(1D, {amount})) AS x")
    with pytest.raises(Exception, match="too large to be summed exactly"):
        df.agg(money.money_sum("x")).collect()


def test_elapsed_days_counts_full_days_across_dst_transitions(spark):
    intervals = [
        (at("2024-01-01 23:00"), at("2024-01-02 01:00")),
        (at("2024-01-01 18:00"), at("2024-01-03 12:00")),
        (at("2024-03-30 12:00"), at("2024-03-31 12:00")),
        (at("2024-03-31 02:30"), at("2024-04-01 02:30")),
    ]
    elapsed = dates.elapsed_days("a", "b")
    assert evaluate(spark, elapsed, intervals, "a timestamp_ntz, b timestamp_ntz") == [
        0,
        1,
        1,
        1,
    ]


def test_segment_counts_across_all_rfm_score_combinations(spark):
    combinations = product(range(1, 6), repeat=3)
    segments = evaluate(
        spark, scores.rfm_segment("r", "f", "m"), combinations, "r int, f int, m int"
    )
    assert [Counter(segments)[name] for name in scores.SEGMENTS] == [
        8,
        22,
        20,
        12,
        20,
        43,
    ]


def test_headers_are_normalised_to_column_names(spark):
    cases = {
        " Customer ID\t": "customer_id",
        "CustomerID": "customerid",
        " A  b": "a__b",
    }
    normalised = cells.column_name(col("header"))
    assert evaluate(spark, normalised, zip(cases), "header string") == list(
        cases.values()
    )


def test_serial_to_timestamp_supports_1900_and_1904_date_systems(spark):
    cases = {
        (45363.4409722222, False): at("2024-03-12 10:35"),
        (43901.4409722222, True): at("2024-03-12 10:35"),
        (45363.9999999, False): at("2024-03-13"),
        (1.0, False): at("1900-01-01"),
        (61.0, False): at("1900-03-01"),
        (0.0, True): at("1904-01-01"),
        (-1.0, False): None,
        (1e300, False): None,
        (nan, False): None,
    }
    timestamp = cells.serial_to_timestamp(col("serial"), col("mac"))
    assert evaluate(spark, timestamp, cases, "serial double, mac boolean") == list(
        cases.values()
    )
