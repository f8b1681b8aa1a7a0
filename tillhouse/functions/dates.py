"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    extract,
    format_string,
    lit,
    make_dt_interval,
    month,
    quarter,
    trunc,
    when,
    year,
)

from tillhouse.functions.columns import ColumnOrName, as_column


def today_utc() -> date:
    """Return the current UTC date, used as the default run date."""
    return datetime.now(UTC).date()


def timestamp_literal(timestamp: datetime | str | None) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` alone would apply the system time zone."""
    return lit(str(timestamp) if timestamp else None).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Return an interval of `num_days` 24-hour days."""
    return make_dt_interval(lit(num_days))


def calendar_date(timestamp: ColumnOrName = "invoicedate") -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName = "invoicedate") -> Column:
    """Truncate a timestamp or date to the first day of its month, the monthly grouping key."""
    return trunc(calendar_date(timestamp), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def calendar_parts(date_col: ColumnOrName) -> list[Column]:
    """Extract `day`, `month`, `year` and `quarter` columns from a date."""
    return [
        dayofmonth(date_col).alias("day"),
        month(date_col).alias("month"),
        year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
    ]


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods between timestamps. `datediff` would count date boundaries."""
    return extract(lit("DAY"), as_column(end) - as_column(start)).cast("bigint")


def period_label(date_col: ColumnOrName) -> Column:
    """Format a date as `YYYY-MM`, preserving nulls. Best applied after aggregation."""
    label = format_string("%04d-%02d", year(date_col), month(date_col))
    return when(as_column(date_col).isNotNull(), label)


def quarter_label(date_col: ColumnOrName) -> Column:
    """Format a date as `YYYY-Qn`."""
    return format_string("%04d-Q%d", year(date_col), quarter(date_col))


def year_label(date_col: ColumnOrName) -> Column:
    """Format a date as `YYYY`."""
    return format_string("%04d", year(date_col))
