"""Predict churn, the probability that a customer makes no purchase in the next 90 days.

Under the fitted BG/NBD model, this covers both inactive customers and active ones who do not buy.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expm1, log1p, var_pop

from tillhouse.models.alive import predict_alive_probability, fit_parameters
from tillhouse.models.habits import HORIZON_DAYS, build_customer_features
from tillhouse.models.metrics import area_under_roc, with_mean_ranks
from tillhouse.models.store import ModelValues, load_model_values, save_model_values
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

MODEL_NAME = "churn"
METRICS_NAME = "churn_quality"


def train_churn(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Train with the last 90 days held out, and return predictions for the holdout period.

    Saves the model and its evaluation metrics, including two baselines: ranking by inactivity and
    the best constant prediction.
    """
    customers = build_customer_features(sales, HORIZON_DAYS)
    model = fit_parameters(customers)
    churned = col("next_visits") == 0
    predictions = customers.select(
        "customer_id",
        _predict_churn_probability(model),
        churned.alias("churned"),
        "silence",
    )
    run_concurrently(
        warehouse.spark,
        lambda: save_model_values(warehouse, MODEL_NAME, model),
        lambda: save_model_values(
            warehouse, METRICS_NAME, _compute_metrics(predictions)
        ),
    )
    return predictions.drop("silence")


def predict_churn(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Return each customer's `churn_probability` for the 90 days after the latest sale."""
    model = load_model_values(warehouse, MODEL_NAME)
    return build_customer_features(sales).select(
        "customer_id", _predict_churn_probability(model)
    )


def _predict_churn_probability(model: Mapping[str, float]) -> Column:
    gamma_shape = col("repeats") + model["r"]
    gamma_rate = col("age_days") + model["alpha"]
    p_purchase_given_alive = -expm1(-gamma_shape * log1p(HORIZON_DAYS / gamma_rate))
    return (1 - predict_alive_probability(model) * p_purchase_given_alive).alias(
        "churn_probability"
    )


def _compute_metrics(predictions: DataFrame) -> ModelValues:
    label = col("churned").cast("double")
    metrics = with_mean_ranks(predictions, ["churn_probability", "silence"]).agg(
        area_under_roc("churn_probability", "churned").alias("auc"),
        area_under_roc("silence", "churned").alias("baseline_auc"),
        avg((col("churn_probability") - label) ** 2).alias("squared_error"),
        var_pop(label).alias("baseline_squared_error"),
    )
    return metrics.first().asDict()
