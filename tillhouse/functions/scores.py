"""Column expressions for RFM scoring and customer segmentation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, greatest, least, lit, when

from tillhouse.functions.columns import ColumnOrName, as_column

SEGMENTS = ("Champions", "Loyal", "Recent", "At Risk", "Lost", "Others")


def quantile_bucket(value: ColumnOrName, edges: Iterable[Column]) -> Column:
    """Return the bucket number: 1 plus the count of inner bin `edges` strictly below `value`."""
    value = as_column(value)
    return sum(((value > edge).cast("bigint") for edge in edges), lit(1).cast("bigint"))


def rfm_code(
    recency: ColumnOrName, frequency: ColumnOrName, monetary: ColumnOrName
) -> Column:
    """Concatenate the three scores into an RFM code such as '543'."""
    return concat(
        *(as_column(score).cast("string") for score in (recency, frequency, monetary))
    )


def rfm_segment(
    recency: ColumnOrName, frequency: ColumnOrName, monetary: ColumnOrName
) -> Column:
    """Map recency, frequency and monetary scores (1 to 5) to a segment.

    Customers with high frequency and monetary scores are Champions if recently active and At Risk
    otherwise. Other recently active customers are Loyal, or Recent if their frequency is low.
    Customers with low recency and frequency scores are Lost.
    """
    r = as_column(recency)
    f = as_column(frequency)
    m = as_column(monetary)
    is_high_value = least(f, m) >= 4
    active_segment = (
        when(is_high_value, "Champions").when(f >= 3, "Loyal").otherwise("Recent")
    )
    inactive_segment = (
        when(is_high_value, "At Risk")
        .when(greatest(r, f) <= 2, "Lost")
        .otherwise("Others")
    )
    return when(r >= 4, active_segment).otherwise(inactive_segment)
