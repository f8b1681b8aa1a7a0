"""Rank-based evaluation metrics, computed exactly and without a global window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, covar_pop, lit, stddev_pop, when

from tillhouse.functions.money import safe_divide
from tillhouse.operators.joins import LookupTable
from tillhouse.operators.ordering import rank_rows


def with_mean_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `<column>_rank` for each numeric column, assigning tied values their mean rank."""
    grouped_values = df.unpivot([], list(columns), "_column", "_value").groupBy(
        "_column", "_value"
    )
    ranked = rank_rows(
        grouped_values.count(), ["_value"], within=["_column"], summing="count"
    )
    mean_rank = col("running") - (col("count") - 1) / 2
    join_keys = ["_column", "_value"]
    rank_lookup = LookupTable(
        ranked.select(*join_keys, mean_rank.alias("_rank")), join_keys
    )
    for name in columns:
        keyed_df = df.withColumns({"_column": lit(name), "_value": col(name)})
        df = (
            rank_lookup.join(keyed_df)
            .drop(*join_keys)
            .withColumnRenamed("_rank", f"{name}_rank")
        )
    return df


def area_under_roc(score_col: str, label_col: str) -> Column:
    """Return an aggregate for ROC AUC, the probability that a positive outranks a negative.

    Apply it to the output of `with_mean_ranks`.
    """
    num_positives = count_if(label_col).cast("double")
    u_statistic = (
        F.sum(when(col(label_col), col(f"{score_col}_rank")))
        - num_positives * (num_positives + 1) / 2
    )
    return safe_divide(u_statistic, num_positives * (count("*") - num_positives))


def rank_correlation(x_col: str, y_col: str) -> Column:
    """Return an aggregate for Spearman's correlation, which is null if either column is constant.

    Apply it to the output of `with_mean_ranks`.
    """
    x_rank, y_rank = f"{x_col}_rank", f"{y_col}_rank"
    return safe_divide(
        covar_pop(x_rank, y_rank), stddev_pop(x_rank) * stddev_pop(y_rank)
    )
