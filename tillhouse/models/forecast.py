"""Four-week forecast of daily revenue per customer country: level * weekday * seasonal factor.

Most countries have too few sales to estimate their own seasonality, so the weekday and seasonal
factors are pooled across countries and only the level is estimated per country.
"""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tillhouse.functions.dates import calendar_date, today_utc
from tillhouse.functions.money import decimal_sum, to_money
from tillhouse.models.store import save_model_values
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.cleaning import filter_dated_sales
from tillhouse.plans.star import build_dim_customer
from tillhouse.plans.trends import YOY_LAG_DAYS
from tillhouse.scratch import checkpoint_with_metrics
from tillhouse.sources.warehouse import Warehouse

QUALITY = "revenue_forecast_quality"
FORECAST_DAYS = 28
DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class SmoothingConfig:
    """Settings for estimating the revenue level and the seasonal factor.

    A country's level is estimated from its last `level_days`, and the seasonal factor from the same
    period a year earlier. Last year's change is a single noisy observation, so it is clamped by
    `max_seasonal_change` and damped with a square root. Seasonality is disabled if that limit is 1
    or the sales history is too short.
    """

    level_days: int = 56
    max_seasonal_change: float = 4.0


def forecast_revenue(
    sales: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> DataFrame:
    """Return `predicted_revenue` per country for the 28 days after the latest sale."""
    daily_revenue, last_day = _aggregate_daily_revenue(sales)
    return _forecast(daily_revenue, last_day + timedelta(1), smoothing).drop(
        "last_week"
    )


def backtest_revenue(
    warehouse: Warehouse,
    sales: DataFrame,
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> DataFrame:
    """Hold out the last 28 days and return their forecast along with `actual_revenue`.

    Saves the total absolute error of the model and of a naive baseline that repeats the last week.
    """
    daily_revenue, last_day = _aggregate_daily_revenue(sales)
    predictions = _forecast(
        daily_revenue, last_day - timedelta(FORECAST_DAYS - 1), smoothing
    )
    actuals = daily_revenue.withColumnRenamed("country", "sold_in")
    join_condition = col("country").eqNullSafe(col("sold_in")) & (
        col("sale_date") == col("day")
    )
    backtest_df, error_metrics = checkpoint_with_metrics(
        predictions.join(actuals, join_condition, "left").select(
            *predictions.columns, to_money("revenue").alias("actual_revenue")
        ),
        absolute_error=expr("sum(abs(predicted_revenue - actual_revenue))"),
        baseline_absolute_error=expr("sum(abs(last_week - actual_revenue))"),
    )
    save_model_values(warehouse, QUALITY, error_metrics)
    return backtest_df.drop("last_week")


def _aggregate_daily_revenue(sales: DataFrame) -> tuple[DataFrame, date]:
    visits = (
        filter_dated_sales(sales)
        .groupBy("customer_id", calendar_date().alias("day"))
        .agg(decimal_sum("total_price").alias("spend"))
    )
    daily_revenue, metrics = checkpoint_with_metrics(
        lookup_join(visits, build_dim_customer(sales), "customer_id", skewed_as=sales)
        .groupBy("country", "day")
        .agg(F.sum("spend").alias("revenue")),
        last_day=F.max("day").cast("string"),
    )
    return daily_revenue, (
        date.fromisoformat(metrics["last_day"]) if metrics["last_day"] else today_utc()
    )


def _forecast(
    daily_revenue: DataFrame, start_date: date, smoothing: SmoothingConfig
) -> DataFrame:
    """Forecast 28 days from `start_date`.

    `last_week` holds the revenue for the same weekday in the week before `start_date`.
    """
    days_ago = datediff(lit(start_date), "day")
    history = daily_revenue.filter(days_ago > 0).withColumns(
        {"back": days_ago, "weekday": pmod(-days_ago, DAYS_PER_WEEK)}
    )
    weekday_factors, seasonal_factor = _estimate_seasonality(history, smoothing)
    weekday_factor = lit(weekday_factors)[col("weekday")]

    recent_revenue = when(col("back") <= smoothing.level_days, col("revenue"))
    last_week = when(col("back") <= DAYS_PER_WEEK, struct("weekday", "revenue"))
    country_stats = history.groupBy("country").agg(
        least(
            greatest(F.max("back"), lit(DAYS_PER_WEEK)), lit(smoothing.level_days)
        ).alias("days"),
        to_money(F.sum(recent_revenue)).alias("total"),
        collect_list(try_divide(recent_revenue.cast("double"), weekday_factor)).alias(
            "adjusted"
        ),
        map_from_entries(collect_list(last_week)).alias("last_week"),
    )
    # Average the median, which minimizes absolute error, and the mean, which keeps totals unbiased.
    # Missing days count as 0.
    median = get(sort_array("adjusted", asc=False), floor(col("days") / 2).cast("int"))
    level = (coalesce(median, lit(0.0)) + col("total") / col("days")) / 2
    return (
        country_stats.withColumn(
            "ahead", explode(sequence(lit(0), lit(FORECAST_DAYS - 1)))
        )
        .withColumn("weekday", pmod("ahead", DAYS_PER_WEEK))
        .select(
            "country",
            date_add(lit(start_date), "ahead").alias("sale_date"),
            (level * weekday_factor * seasonal_factor).alias("predicted_revenue"),
            to_money(try_element_at("last_week", "weekday")).alias("last_week"),
        )
    )


def _estimate_seasonality(
    history: DataFrame, smoothing: SmoothingConfig
) -> tuple[list[float], float]:
    """Return the weekday factors (revenue relative to the mean) and the yearly seasonal factor."""

    def sum_revenue(condition: Column) -> Column:
        return to_money(F.sum(when(condition, col("revenue"))))

    days_ago = col("back")
    level_days = smoothing.level_days
    max_change = smoothing.max_seasonal_change
    *weekday_totals, mean_before, mean_after, history_days = history.agg(
        *(sum_revenue(col("weekday") == weekday) for weekday in range(DAYS_PER_WEEK)),
        sum_revenue(days_ago.between(YOY_LAG_DAYS + 1, YOY_LAG_DAYS + level_days))
        / level_days,
        sum_revenue(days_ago.between(YOY_LAG_DAYS - FORECAST_DAYS + 1, YOY_LAG_DAYS))
        / FORECAST_DAYS,
        F.max(days_ago),
    ).first()
    mean = sum(weekday_totals) / DAYS_PER_WEEK
    weekday_factors = (
        [total / mean for total in weekday_totals] if mean else [1.0] * DAYS_PER_WEEK
    )
    seasonal_change = (
        mean_after / mean_before
        if mean_before and history_days >= YOY_LAG_DAYS + level_days
        else 1.0
    )
    return weekday_factors, math.sqrt(
        min(max(seasonal_change, 1 / max_change), max_change)
    )
