"""Customer behaviour over time.

Sales are aggregated to one row per customer and day or month before any window is applied, so
window partitions are bounded by the date range, even for the most active customer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lag,
    lead,
    lit,
    median,
    row_number,
    when,
)

from tillhouse.functions.dates import (
    calendar_date,
    month_start,
    calendar_months_between,
    period_label,
)
from tillhouse.functions.money import decimal_sum, safe_divide, to_money
from tillhouse.operators.labels import get_most_frequent_label
from tillhouse.plans.cleaning import filter_dated_sales
from tillhouse.scratch import checkpoint_with_metrics


def build_country_history(sales: DataFrame) -> DataFrame:
    """Build SCD Type 2 customer country history; `valid_to` is exclusive, and null if current."""
    sales_with_country = (
        filter_dated_sales(sales)
        .filter("country IS NOT NULL")
        .withColumn("valid_from", calendar_date())
    )
    daily_countries = get_most_frequent_label(
        sales_with_country, ["customer_id", "valid_from"], "country"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    country_changed = ~col("country").eqNullSafe(lag("country").over(customer_window))
    return (
        daily_countries.withColumn("moved", country_changed)
        .filter("moved")
        .select(
            "customer_id",
            row_number().over(customer_window).alias("version"),
            "country",
            "valid_from",
            lead("valid_from").over(customer_window).alias("valid_to"),
        )
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    monthly_spend = (
        filter_dated_sales(sales)
        .groupBy("customer_id", month_start().alias("month"))
        .agg(decimal_sum("total_price").alias("spend"))
    )
    cohort_months = (
        monthly_spend.withColumn(
            "joined", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("joined", "month")
        .agg(count("*").alias("customers"), to_money(F.sum("spend")).alias("revenue"))
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("joined"))
        )
    )
    return cohort_months.select(
        period_label("joined").alias("cohort"),
        calendar_months_between("joined", "month").alias("months_since"),
        "cohort_size",
        "customers",
        safe_divide("customers", "cohort_size").alias("retention"),
        "revenue",
    )


def compute_monthly_customer_flow(sales: DataFrame) -> DataFrame:
    """Count first-time, retained, reactivated and lapsed customers per month."""
    customer_months = (
        filter_dated_sales(sales)
        .select("customer_id", month_start().alias("month"))
        .distinct()
    )
    previous_active_month = lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    previous_month = add_months("month", -1)
    monthly_counts = (
        customer_months.withColumn("previous", previous_active_month)
        .groupBy("month")
        .agg(
            count("*").alias("active"),
            count_if(isnull("previous")).alias("first_time"),
            count_if(col("previous") == previous_month).alias("retained"),
            count_if(col("previous") < previous_month).alias("reactivated"),
        )
    )
    month_window = Window.orderBy("month")
    is_consecutive_month = lag("month").over(month_window) == previous_month
    lapsed = when(
        is_consecutive_month, lag("active").over(month_window) - col("retained")
    ).otherwise(0)
    return monthly_counts.select(
        period_label("month").alias("period"),
        "active",
        "first_time",
        "retained",
        "reactivated",
        lapsed.alias("lapsed"),
    )


def compute_purchase_intervals(sales: DataFrame) -> DataFrame:
    """Compute statistics on the gaps between purchase days for each repeat customer.

    A customer is `overdue` if the time since their last purchase exceeds their longest gap.
    """
    purchase_days = (
        filter_dated_sales(sales)
        .select("customer_id", calendar_date().alias("day"))
        .distinct()
    )
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    )
    interval_stats, metrics = checkpoint_with_metrics(
        purchase_days.withColumn("gap", gap_days)
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max("day").alias("last_day"),
        ),
        today=F.max("last_day").cast("string"),
    )
    return (
        interval_stats.filter("purchase_days > 1")
        .withColumn(
            "days_silent", datediff(lit(metrics["today"]).cast("date"), "last_day")
        )
        .withColumn("overdue", col("days_silent") > col("max_gap"))
        .drop("last_day")
    )
