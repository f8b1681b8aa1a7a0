"""BG/NBD model of the probability that a customer is still active (Fader, Hardie and Lee, 2005).

The four parameters are fitted with Newton's method. Each iteration makes one Spark pass to sum the
log-likelihood over a small finite-difference stencil; only the sums are collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    lit,
    log,
    log1p,
    when,
)

from tillhouse.errors import NotConvergedError
from tillhouse.functions.dates import calendar_date
from tillhouse.models.store import load_model_values, save_model_values
from tillhouse.plans.cleaning import filter_dated_sales
from tillhouse.scratch import checkpoint_with_metrics
from tillhouse.session import register_module_by_value
from tillhouse.sources.warehouse import Warehouse

register_module_by_value(__name__)

MODEL_NAME = "alive"
PARAMETER_NAMES = ("r", "alpha", "a", "b")
HISTORY_COLUMNS = ("repeats", "last_day", "age_days")

# Optimise in log space to keep the parameters positive.
AXES = np.eye(len(PARAMETER_NAMES))
AXIS_PAIRS = list(combinations(range(len(PARAMETER_NAMES)), 2))
DIRECTIONS = np.vstack([AXES, [AXES[i] + AXES[j] for i, j in AXIS_PAIRS]])
FINITE_DIFFERENCE_STEP = 1e-3
MAX_STEP_SIZE = 1.5
MIN_CURVATURE = 1e-6
CONVERGENCE_TOLERANCE = 1e-8
MAX_PASSES = 1_000


def train_alive(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Fit and save the parameters, and return each customer's purchase history with `p_alive`."""
    customers = build_purchase_histories(sales)
    parameters = fit_parameters(customers)
    save_model_values(warehouse, MODEL_NAME, parameters)
    return customers.withColumn("p_alive", predict_alive_probability(parameters))


def predict_alive(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Return each customer's purchase history with `p_alive`, using the saved parameters."""
    parameters = load_model_values(warehouse, MODEL_NAME)
    return build_purchase_histories(sales).withColumn(
        "p_alive", predict_alive_probability(parameters)
    )


def build_purchase_histories(sales: DataFrame) -> DataFrame:
    """Compute the BG/NBD frequency, recency and age of each customer.

    `repeats` counts repeat purchase days. `last_day` and `age_days` are the days from the first
    purchase to the customer's last purchase and to the latest sale in the data, respectively.
    """
    purchase_days = (
        filter_dated_sales(sales)
        .select("customer_id", calendar_date().alias("day"))
        .distinct()
    )
    customers, metrics = checkpoint_with_metrics(
        purchase_days.groupBy("customer_id").agg(
            (count("*") - 1).alias("repeats"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        ),
        today=F.max("last").cast("string"),
    )
    return customers.select(
        "customer_id",
        "repeats",
        datediff("last", "first").alias("last_day"),
        datediff(lit(metrics["today"]).cast("date"), "first").alias("age_days"),
    )


def fit_parameters(customers: DataFrame) -> dict[str, float]:
    """Fit maximum-likelihood parameters to the output of `build_purchase_histories`.

    Raises `NotConvergedError` if the optimiser does not converge.
    """
    histories, totals = checkpoint_with_metrics(
        customers.groupBy(*HISTORY_COLUMNS).count(),
        customers=F.sum("count"),
        repeats=F.sum(col("repeats") * col("count")),
        days=F.sum(col("last_day") * col("count")),
        days_seen=coalesce(F.sum(col("age_days") * col("count")), lit(0)),
    )
    if not totals["repeats"]:
        # Without repeat purchases, the likelihood has no maximum and dropout is not identifiable.
        # Fall back to a rate of half a purchase over the total observed customer-days.
        return dict.fromkeys(PARAMETER_NAMES, 1.0) | {
            "alpha": 2.0 * (totals["days_seen"] + 1)
        }

    def compute_mean_log_likelihoods(points: np.ndarray) -> np.ndarray:
        partial_sums = histories.mapInArrow(
            partial(_sum_log_likelihoods, points), "point bigint, value double"
        )
        sums_by_point = dict(partial_sums.groupBy("point").sum("value").collect())
        return (
            np.array([sums_by_point[point] for point in range(len(points))])
            / totals["customers"]
        )

    start = np.log([1.0, totals["days"] / totals["repeats"], 1.0, 5.0])
    return dict(
        zip(
            PARAMETER_NAMES,
            np.exp(_maximise(compute_mean_log_likelihoods, start)).tolist(),
            strict=True,
        )
    )


def predict_alive_probability(parameters: Mapping[str, float]) -> Column:
    """Return the probability that a customer is still active, given their purchase history."""
    r, alpha, a, b = (parameters[name] for name in PARAMETER_NAMES)
    x, last, age = map(col, HISTORY_COLUMNS)
    log_odds_inactive = log(a / (x - 1 + b)) + (x + r) * log1p(
        (age - last) / (last + alpha)
    )
    return when(x > 0, 1 / (1 + exp(log_odds_inactive))).otherwise(1.0)


def _sum_log_likelihoods(
    points: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, last, age, weight = (
            batch[name].to_numpy() for name in (*HISTORY_COLUMNS, "count")
        )
        sums = [
            weight @ _log_likelihood(x, last, age, *np.exp(point)) for point in points
        ]
        yield pa.record_batch({"point": np.arange(len(points)), "value": sums})


def _log_likelihood(
    x: np.ndarray,
    last: np.ndarray,
    age: np.ndarray,
    r: float,
    alpha: float,
    a: float,
    b: float,
) -> np.ndarray:
    # For integer x, the gamma function ratios reduce to products over the previous purchases.
    purchase_index = np.arange(x.max(initial=0))
    log_products = np.append(
        0.0, np.cumsum(np.log(r + purchase_index) - np.log1p(a / (b + purchase_index)))
    )
    log_likelihood_alive = (
        log_products[x] - r * np.log1p(age / alpha) - x * np.log(alpha + age)
    )
    log_odds_dropout = np.log(a / (np.maximum(x - 1, 0) + b))
    log_odds_inactive = log_odds_dropout + (r + x) * np.log1p(
        (age - last) / (alpha + last)
    )
    return log_likelihood_alive + np.where(
        x > 0, np.logaddexp(0.0, log_odds_inactive), 0.0
    )


def _maximise(
    objective: Callable[[np.ndarray], np.ndarray], start: np.ndarray
) -> np.ndarray:
    """Maximise `objective` using Newton's method with central differences and backtracking."""
    offsets = FINITE_DIFFERENCE_STEP * np.vstack(
        [np.zeros(len(start)), DIRECTIONS, -DIRECTIONS]
    )
    best_point = start
    best_value = -np.inf
    step = np.zeros(len(start))
    for _ in range(MAX_PASSES):
        values = objective(best_point + step + offsets)
        if not values[0] >= best_value - CONVERGENCE_TOLERANCE:
            step /= 4
            continue
        best_point = best_point + step
        best_value = values[0]
        gradient, hessian = _estimate_derivatives(values)
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        step = eigenvectors @ (
            eigenvectors.T @ gradient / np.maximum(abs(eigenvalues), MIN_CURVATURE)
        )
        step /= max(1.0, np.linalg.norm(step) / MAX_STEP_SIZE)
        if gradient @ step < CONVERGENCE_TOLERANCE:
            return best_point
    raise NotConvergedError(
        f"the likelihood was still rising after {MAX_PASSES} passes"
    )


def _estimate_derivatives(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    num_params = len(PARAMETER_NAMES)
    forward, backward = values[1:].reshape(2, -1)
    second_derivs = (forward + backward - 2 * values[0]) / FINITE_DIFFERENCE_STEP**2
    hessian = np.diag(second_derivs[:num_params])
    for (i, j), second_deriv in zip(
        AXIS_PAIRS, second_derivs[num_params:], strict=True
    ):
        hessian[i, j] = hessian[j, i] = (
            second_deriv - second_derivs[i] - second_derivs[j]
        ) / 2
    return (forward - backward)[:num_params] / (2 * FINITE_DIFFERENCE_STEP), hessian
