"""Customer spend prediction for the next 90 days: expected visits times spend per visit.

Expected visits come from the fitted BG/NBD model. Monetary values are excluded from the fit so that
a few very large accounts cannot dominate it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expm1, log1p

from tillhouse.models.alive import predict_alive_probability, fit_parameters
from tillhouse.models.habits import HORIZON_DAYS, build_customer_features
from tillhouse.models.metrics import rank_correlation, with_mean_ranks
from tillhouse.models.store import ModelValues, load_model_values, save_model_values
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

MODEL_NAME = "spend"
QUALITY = "spend_quality"
TYPICAL_VISIT_KEY = "typical_visit"


def train_spend(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Train on all but the last 90 days and return the predictions for that holdout period.

    Saves the model and its evaluation metrics, including a baseline that ranks by past spend.
    """
    features = build_customer_features(sales, HORIZON_DAYS)
    # Use a geometric mean, which is robust to outliers such as a wholesale account.
    typical_visit_spend = expm1(avg(log1p(col("past_spend") / (col("repeats") + 1))))
    model = fit_parameters(features) | {
        TYPICAL_VISIT_KEY: features.agg(typical_visit_spend).first()[0] or 0.0
    }
    predictions = features.select(
        "customer_id",
        "past_spend",
        _forecast_spend(model),
        col("next_spend").alias("actual_spend"),
    )
    run_concurrently(
        warehouse.spark,
        lambda: save_model_values(warehouse, MODEL_NAME, model),
        lambda: save_model_values(warehouse, QUALITY, _compute_metrics(predictions)),
    )
    return predictions


def predict_spend(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Return each customer's `predicted_spend` for the 90 days after the latest sale."""
    model = load_model_values(warehouse, MODEL_NAME)
    return build_customer_features(sales).select(
        "customer_id", "past_spend", _forecast_spend(model)
    )


def _forecast_spend(model: Mapping[str, float]) -> Column:
    visits_per_day = (col("repeats") + model["r"]) / (col("age_days") + model["alpha"])
    # Add one typical visit as a prior to stabilize the mean for customers with few visits.
    spend_per_visit = (col("past_spend") + model[TYPICAL_VISIT_KEY]) / (
        col("repeats") + 2
    )
    return (
        predict_alive_probability(model)
        * visits_per_day
        * HORIZON_DAYS
        * spend_per_visit
    ).alias("predicted_spend")


def _compute_metrics(predictions: DataFrame) -> ModelValues:
    metrics = with_mean_ranks(
        predictions, ["predicted_spend", "past_spend", "actual_spend"]
    ).agg(
        rank_correlation("predicted_spend", "actual_spend").alias("rank_correlation"),
        rank_correlation("past_spend", "actual_spend").alias(
            "baseline_rank_correlation"
        ),
        F.sum("predicted_spend").alias("predicted_total"),
        F.sum("actual_spend").alias("actual_total"),
    )
    return metrics.first().asDict()
