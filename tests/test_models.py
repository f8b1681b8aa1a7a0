"""Tests that models outperform their baselines on held-out sales without data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from tests.compare import assert_same_rows
from tests.samples import Line, at, make_lines_df
from tillhouse.errors import NotConvergedError
from tillhouse.functions.dates import timestamp_literal
from tillhouse.models import alive, churn, clusters, forecast, recommend, spend
from tillhouse.models.anomalies import detect_anomalous_invoices
from tillhouse.models.attribution import attribute_guest_invoices
from tillhouse.models.store import load_model_values
from tillhouse.plans import rfm
from tillhouse.plans.cleaning import clean_transactions, filter_dated_sales
from tillhouse.queries.common import read_sales, compute_rfm_scores
from tillhouse.session import run_concurrently


@pytest.fixture(scope="module")
def sales(spark, data_root):
    return read_sales(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def ledger(sales) -> pd.DataFrame:
    """Return the dated sales, with `later` flagging the holdout period (the last 90 days)."""
    sales_pdf = filter_dated_sales(sales).toArrow().to_pandas()
    return sales_pdf.assign(later=sales_pdf.invoicedate > get_cutoff(sales_pdf))


def get_cutoff(sales_pdf: pd.DataFrame) -> pd.Timestamp:
    return sales_pdf.invoicedate.max() - timedelta(days=90)


def alter_sales_after_cutoff(sales, cutoff):
    """Perturb customer IDs and amounts after the cutoff, leaving earlier sales unchanged."""
    offset = (col("invoicedate") > timestamp_literal(cutoff)).cast("int")
    return filter_dated_sales(sales).withColumns(
        {
            "customer_id": col("customer_id") + offset,
            "total_price": col("total_price") + offset,
        }
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    score_diffs = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def to_pandas_by_customer(df) -> pd.DataFrame:
    return df.toPandas().set_index("customer_id").sort_index()


def test_churn_model_beats_recency_and_constant_baselines(warehouse, sales, ledger):
    predictions = to_pandas_by_customer(churn.train_churn(warehouse, sales))
    last_purchase = ledger[~ledger.later].groupby("customer_id").invoicedate.max()
    assert list(predictions.index) == list(last_purchase.index)
    assert list(predictions.churned) == list(
        ~last_purchase.index.isin(ledger.customer_id[ledger.later])
    )

    metrics = {
        "auc": area_under_roc(predictions.churn_probability, predictions.churned),
        "baseline_auc": area_under_roc(
            -last_purchase.astype("int64"), predictions.churned
        ),
        "squared_error": (
            (predictions.churn_probability - predictions.churned) ** 2
        ).mean(),
        "baseline_squared_error": predictions.churned.var(ddof=0),
    }
    assert load_model_values(warehouse, churn.METRICS_NAME) == pytest.approx(metrics)
    assert metrics["auc"] > metrics["baseline_auc"]
    assert metrics["squared_error"] < metrics["baseline_squared_error"]
    assert churn.predict_churn(warehouse, sales).count() == ledger.customer_id.nunique()


def test_spend_model_ranks_customers_better_than_past_spend(warehouse, sales, ledger):
    predictions = to_pandas_by_customer(spend.train_spend(warehouse, sales))
    totals = ledger.pivot_table("total_price", "customer_id", "later", "sum").loc[
        predictions.index
    ]
    assert np.allclose(predictions[["past_spend", "actual_spend"]], totals.fillna(0))

    correlations = predictions.rank().corr().actual_spend
    metrics = load_model_values(warehouse, spend.QUALITY)
    assert metrics["rank_correlation"] == pytest.approx(correlations.predicted_spend)
    assert correlations.predicted_spend > correlations.past_spend
    assert 0.5 < predictions.predicted_spend.sum() / predictions.actual_spend.sum() < 2
    assert (
        to_pandas_by_customer(
            spend.predict_spend(warehouse, sales)
        ).predicted_spend.min()
        >= 0
    )


@pytest.mark.parametrize(
    "start", ["2025-06-01", "2025-04-15", "2025-03-28", "2025-03-10", "2023"]
)
def test_churn_and_spend_beat_baselines_across_history_lengths(
    spark, warehouse, data_root, start
):
    sales = read_sales(spark, str(data_root / "sf0.1"))
    sales = sales.where(col("invoicedate") >= timestamp_literal(start))
    trainers = (churn.train_churn, spend.train_spend)
    run_concurrently(spark, *(partial(train, warehouse, sales) for train in trainers))
    metrics = load_model_values(warehouse, churn.METRICS_NAME) | load_model_values(
        warehouse, spend.QUALITY
    )
    assert metrics["auc"] > metrics["baseline_auc"]
    assert metrics["squared_error"] < metrics["baseline_squared_error"]
    assert metrics["rank_correlation"] > metrics["baseline_rank_correlation"]
    assert 0.5 < metrics["predicted_total"] / metrics["actual_total"] < 2


@pytest.mark.parametrize(
    ("model", "train"),
    [(alive, alive.train_alive), (clusters, clusters.train_clusters)],
)
def test_unconverged_model_is_not_saved(warehouse, sales, monkeypatch, model, train):
    monkeypatch.setattr(model, "MAX_PASSES", 1)
    with pytest.raises(NotConvergedError):
        train(warehouse, sales)
    assert not (warehouse.root / "models").exists()


@pytest.mark.parametrize(
    ("train", "column"),
    [(churn.train_churn, "churn_probability"), (spend.train_spend, "predicted_spend")],
)
def test_predictions_ignore_sales_after_cutoff(warehouse, sales, ledger, train, column):
    altered = train(warehouse, alter_sales_after_cutoff(sales, get_cutoff(ledger)))
    assert np.allclose(
        to_pandas_by_customer(train(warehouse, sales))[column],
        to_pandas_by_customer(altered)[column],
    )


def test_clusters_have_lower_inertia_than_rfm_segments(warehouse, sales):
    assignments = clusters.train_clusters(warehouse, sales)
    assert_same_rows(clusters.assign_clusters(warehouse, sales), assignments)
    result = to_pandas_by_customer(assignments)
    features = np.log1p(result[list(rfm.MEASURE_COLUMNS)])
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2).sum().sum()
        )

    assert set(result.cluster) == set(range(6))
    assert compute_inertia(result.cluster) <= 0.9 * compute_inertia(
        to_pandas_by_customer(compute_rfm_scores(sales)).segment
    )
    centroid_offsets = (
        features.to_numpy()[:, None]
        - features.groupby(result.cluster).mean().to_numpy()
    )
    assert (
        (centroid_offsets**2).sum(axis=2).argmin(axis=1) == result.cluster
    ).mean() >= 0.95


def test_alive_parameters_maximise_bg_nbd_likelihood(warehouse, sales, ledger):
    customers = alive.train_alive(warehouse, sales).collect()
    params = load_model_values(warehouse, alive.MODEL_NAME)
    purchase_dates = ledger.invoicedate.dt.floor("D")
    summaries = (
        purchase_dates.groupby(ledger.customer_id)
        .agg(["nunique", "min", "max"])
        .itertuples()
    )
    as_of_date = purchase_dates.max()
    expected = [
        (c, n - 1, (end - start).days, (as_of_date - start).days)
        for c, n, start, end in summaries
    ]
    assert_same_rows((row[:4] for row in customers), expected)

    def dropout_odds(x, recency, age, r, alpha, a, b) -> float:
        return (
            a / (b + x - 1) * ((alpha + age) / (alpha + recency)) ** (r + x)
            if x
            else 0.0
        )

    def log_likelihood(r, alpha, a, b) -> float:
        lgamma = math.lgamma
        return sum(
            (
                lgamma(r + x)
                - lgamma(r)
                + lgamma(a + b)
                + lgamma(b + x)
                - lgamma(b)
                - lgamma(a + b + x)
            )
            + (r * math.log(alpha) - (r + x) * math.log(alpha + age))
            + math.log1p(dropout_odds(x, recency, age, r, alpha, a, b))
            for _, x, recency, age, _ in customers
        )

    for name in alive.PARAMETER_NAMES:
        for factor in (0.995, 1.005):
            assert log_likelihood(
                **params | {name: params[name] * factor}
            ) < log_likelihood(**params)
    for _, *history, p_alive in customers:
        assert p_alive == pytest.approx(1 / (1 + dropout_odds(*history, **params)))
    assert_same_rows(alive.predict_alive(warehouse, sales), customers)


def test_alive_probability_is_numerically_stable_for_frequent_buyers(spark):
    histories = spark.sql("VALUES (3000, 3000, 9000), (9000, 9000, 9000)").toDF(
        *alive.HISTORY_COLUMNS
    )
    probabilities = histories.select(
        alive.predict_alive_probability({"r": 1, "alpha": 1, "a": 1, "b": 0.5})
    ).collect()
    assert [row[0] for row in probabilities] == pytest.approx([0, 1], abs=1e-3)


def test_recommendations_exclude_past_purchases_and_beat_best_sellers(
    warehouse, sales, ledger
):
    result = recommend.backtest_recommendations(warehouse, sales).toPandas()
    purchases = ledger.dropna(subset="stockcode")
    past_codes = purchases[~purchases.later].groupby("customer_id").stockcode.agg(set)
    holdout_codes = defaultdict(
        set, purchases[purchases.later].groupby("customer_id").stockcode.agg(set)
    )
    buyer_counts = Counter(code for codes in past_codes for code in codes)
    popular_codes = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))

    baseline_hits = 0
    assert set(result.customer_id) == set(past_codes.index)
    for customer, recommendations in result.groupby("customer_id"):
        candidates = [
            code for code in popular_codes if code not in past_codes[customer]
        ]
        assert sorted(recommendations["rank"]) == list(range(1, 11))
        assert len(set(recommendations.stock_code) & set(candidates)) == 10
        assert recommendations.bought_later.equals(
            recommendations.stock_code.isin(holdout_codes[customer])
        )
        baseline_hits += len(holdout_codes[customer].intersection(candidates[:10]))
    hits = result.bought_later.sum()
    assert load_model_values(warehouse, recommend.QUALITY) == {
        "hits": hits,
        "baseline_hits": baseline_hits,
    }
    assert hits > baseline_hits


def test_recommends_remaining_products_when_customer_bought_nearly_all(
    spark, as_if_large
):
    lines = [Line(None, f"{code:04d}", customer_id=1) for code in range(2_500)]
    lines += [Line(None, code, customer_id=2) for code in ("0000", "x", "y")]
    model = recommend.Recommender(
        clean_transactions(make_lines_df(spark, lines)), count=3
    )
    expected = [
        (1, 1, "x"),
        (1, 2, "y"),
        (2, 1, "0001"),
        (2, 2, "0002"),
        (2, 3, "0003"),
    ]
    assert_same_rows(model.recommend(), expected)


def test_recommendations_rank_by_similarity_with_and_without_chunking(
    spark, monkeypatch
):
    monkeypatch.setattr(recommend, "RUN_LENGTH", 12)
    rng = random.Random(5)
    codes = [f"{code:02d}" for code in range(50)]
    baskets = [(rng.randrange(1 + n // 3), rng.sample(codes, 4)) for n in range(150)]
    lines, purchases_by_customer = [], defaultdict(Counter)
    for invoice, (customer, basket) in enumerate(baskets):
        lines += [Line(str(invoice), code, customer_id=customer) for code in basket]
        purchases_by_customer[customer].update(basket)
    invoice_counts = Counter(line.stockcode for line in lines)
    buyer_counts = Counter(
        code for purchases in purchases_by_customer.values() for code in purchases
    )
    pair_counts = Counter(
        pair for _, basket in baskets for pair in permutations(basket, 2)
    )

    expected, best_sellers = [], []
    for customer, purchases in purchases_by_customer.items():
        scores = Counter()
        for (a, b), pair_count in pair_counts.items():
            cosine = pair_count / math.sqrt(invoice_counts[a] * invoice_counts[b])
            if (
                pair_count >= recommend.MIN_SHARED_INVOICES
                and cosine >= recommend.MIN_COSINE
            ):
                scores[b] += purchases[a] * math.floor(cosine * 1e6)
        candidates = sorted(
            set(buyer_counts) - set(purchases),
            key=lambda code: (-buyer_counts[code], code),
        )
        best_sellers += [(customer, *entry) for entry in enumerate(candidates[:10], 1)]
        candidates.sort(key=scores.__getitem__, reverse=True)
        expected += [(customer, *entry) for entry in enumerate(candidates[:10], 1)]
    model = recommend.Recommender(clean_transactions(make_lines_df(spark, lines)))
    assert_same_rows(model.recommend(), expected)
    assert_same_rows(model.best_sellers(), best_sellers)


def test_revenue_forecast_beats_seasonal_naive_baseline(spark, warehouse, data_root):
    sales = read_sales(spark, str(data_root / "sf0.1"))
    backtest = forecast.backtest_revenue(warehouse, sales)
    predictions = backtest.toPandas()
    metrics = load_model_values(warehouse, forecast.QUALITY)
    assert set(predictions.groupby("country", dropna=False).sale_date.nunique()) == {28}
    is_test_day = col("invoicedate") >= timestamp_literal(predictions.sale_date.min())
    actual_total = sales.where(is_test_day).agg(F.sum("total_price")).first()[0]
    assert predictions.actual_revenue.sum() == pytest.approx(actual_total)
    error = (predictions.predicted_revenue - predictions.actual_revenue).abs().sum()
    assert (
        metrics["baseline_absolute_error"]
        > metrics["absolute_error"]
        == pytest.approx(error)
    )
    assert 0.5 < predictions.predicted_revenue.sum() / actual_total < 2

    altered_price = when(is_test_day, 1).otherwise(col("total_price"))
    altered_backtest = forecast.backtest_revenue(
        warehouse, sales.withColumn("total_price", altered_price)
    )
    assert_same_rows(
        altered_backtest.drop("actual_revenue"), backtest.drop("actual_revenue")
    )
    assert (
        forecast.forecast_revenue(sales).toPandas().sale_date.min()
        > predictions.sale_date.max()
    )


def test_anomaly_detection_uses_per_customer_baseline(spark, as_if_large):
    lines = [
        Line(
            str(n),
            quantity=(10 + n % 3) * scale,
            price=2.0 + n % 2,
            customer_id=customer,
        )
        for customer, scale in enumerate([1, 1, 2, 3, 100, 100])
        for n in range(60)
    ]
    lines += [
        Line("slip", quantity=11, price=250.0),
        Line("bulk", quantity=1_100, price=2.5),
    ]
    anomalies = detect_anomalous_invoices(
        clean_transactions(make_lines_df(spark, lines))
    )
    anomalies = anomalies.orderBy("rank").collect()
    reasons = [(row["rank"], row.invoice, row.reason) for row in anomalies]
    assert reasons == [(1, "slip", "high_unit_price"), (2, "bulk", "high_units")]
    assert anomalies[0].usual_value == pytest.approx(27.5, rel=0.2)


def test_detects_tenfold_price_error_in_long_invoice(spark):
    lines = [
        Line(
            str(invoice),
            str(code),
            quantity=1 + (invoice + code) % 9,
            price=1.0 + code % 7 * 3,
        )
        for invoice in range(60)
        for code in range(invoice % 10, invoice % 10 + 30)
    ]
    lines[14] = lines[14]._replace(price=10 * lines[14].price)
    top_anomaly = (
        detect_anomalous_invoices(clean_transactions(make_lines_df(spark, lines)))
        .orderBy("rank")
        .first()
    )
    assert (top_anomaly.invoice, top_anomaly.reason) == ("0", "high_line_price")


def test_attribution_recovers_masked_customers_and_matches_brute_force(
    spark, data_root
):
    sales = read_sales(spark, str(data_root / "sf0.1")).dropna(
        subset=["invoice", "stockcode"]
    )
    sales = sales.fillna("").withColumn("hidden", pmod(F.hash("invoice"), 100) == 0)
    lines = sales.withColumn("customer_id", when(~col("hidden"), col("customer_id")))
    attributions = (
        attribute_guest_invoices(lines).dropna().toPandas().set_index("invoice")
    )

    sales_pdf = sales.toArrow().to_pandas()
    product_keys = ["stockcode", "country"]
    shares = (
        sales_pdf[~sales_pdf.hidden]
        .groupby(product_keys)
        .customer_id.value_counts(normalize=True)
    )
    baskets = sales_pdf.loc[
        sales_pdf.hidden, ["invoice", *product_keys]
    ].drop_duplicates()
    scores = (
        baskets.merge(shares.reset_index())
        .groupby(["invoice", "customer_id"])
        .proportion.sum()
    )
    expected_confidence = (
        scores.groupby("invoice").max() / baskets.invoice.value_counts()
    )
    assert set(expected_confidence.index[expected_confidence > 0.20001]) <= set(
        attributions.index
    )
    assert np.allclose(
        attributions.confidence, expected_confidence[attributions.index], atol=1e-5
    )

    ground_truth = sales_pdf[sales_pdf.hidden].groupby("invoice").customer_id.first()
    assert len(attributions) > 0.25 * len(ground_truth)
    assert (attributions.customer_id == ground_truth[attributions.index]).mean() > 0.5


def test_attribution_prefers_customer_on_same_invoice(spark, as_if_large):
    customer_lines = [Line("A", "x", customer_id=5)] * 3 + [
        Line("A", "x", customer_id=6)
    ]
    customer_lines += [
        Line("B", "y", customer_id=7, country=None, invoicedate=at("2020-01-01"))
    ]
    guest_line = Line(customer_id=None, country=None, stockcode="y")
    guest_lines = [
        guest_line._replace(invoice=invoice) for invoice in ("A", "D", "D", "C1", None)
    ]
    guest_lines.append(guest_line._replace(invoice="E", stockcode=None))
    expected = [
        ("A", 1, 1.0, 5, 0.75, "same_invoice"),
        ("D", 2, 2.0, 7, 1.0, "usual_products"),
        ("E", 1, 1.0, None, None, None),
    ]
    assert_same_rows(
        attribute_guest_invoices(make_lines_df(spark, customer_lines + guest_lines)),
        expected,
    )
