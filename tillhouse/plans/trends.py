"""Sales over time: drill-down cube, daily trend, basket statistics and distinct-buyer sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tillhouse.functions.dates import (
    calendar_date,
    month_start,
    period_label,
    quarter_label,
    year_label,
)
from tillhouse.functions.money import decimal_sum, money_sum, safe_divide, to_money
from tillhouse.operators.joins import LookupTable, lookup_join
from tillhouse.operators.ordering import interpolate_quantile, compute_quantile_bounds
from tillhouse.plans.cleaning import filter_dated_sales
from tillhouse.scratch import materialize_to_parquet

ROLLUP_LABEL = "all"
ACTIVE_WINDOW_DAYS = 30
# Use 52 weeks so year-over-year comparisons fall on the same weekday.
YOY_LAG_DAYS = 364
# 2^14 registers give a standard error of about 0.8% in about 16 KB.
SKETCH_PRECISION = 14


def build_sales_cube(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute exact totals for all 16 grouping sets of period, country and segment.

    `customers` provides each customer's `country` and `segment`. A standard cube with two distinct
    counts would expand every line 48 times. Instead, nearly all counts are computed at the finest
    grain and rolled up, since every customer and almost every invoice has one country and segment.
    """
    grain_cols = ["month", "country", "segment"]
    sum_aggs = [F.sum("units").alias("units"), F.sum("value").alias("value")]
    orders = (
        filter_dated_sales(sales)
        .groupBy("customer_id", "invoice", month_start().alias("month"))
        .agg(
            F.sum("quantity").alias("units"), decimal_sum("total_price").alias("value")
        )
    )
    customer_attributes = customers.select("customer_id", "country", "segment")
    orders = materialize_to_parquet(
        lookup_join(orders, customer_attributes, "customer_id", skewed_as=sales)
    )

    invoices = orders.filter("invoice IS NOT NULL").select("invoice", *grain_cols)
    repeated_invoices = LookupTable(
        invoices.groupBy("invoice").count().filter("count > 1"), "invoice"
    )
    single_cell_counts = (
        repeated_invoices.join(invoices, "left_anti")
        .groupBy(*grain_cols)
        .agg(count("*").alias("orders"))
    )
    additive_totals = (
        orders.groupBy(*grain_cols)
        .agg(*sum_aggs)
        .unionByName(single_cell_counts, allowMissingColumns=True)
    )
    additive_totals = _explode_periods(additive_totals).unionByName(
        _count_buyers_by_period(orders), allowMissingColumns=True
    )
    # Only invoices that span multiple months or customers need deduplicating in each grouping set.
    deduplicated_invoices = _explode_grouping_sets(
        _explode_periods(repeated_invoices.join(invoices, "left_semi").distinct())
    ).distinct()

    partial_totals = _explode_grouping_sets(additive_totals).unionByName(
        deduplicated_invoices.drop("invoice").withColumn("orders", lit(1)),
        allowMissingColumns=True,
    )
    return partial_totals.groupBy("period", "by_country", "country", "segment").agg(
        F.sum("units").alias("units"),
        to_money(F.sum("value")).alias("revenue"),
        coalesce(F.sum("orders"), lit(0)).alias("orders"),
        F.sum("customers").alias("customers"),
    )


def compute_daily_sales_trend(sales: DataFrame) -> DataFrame:
    """Build a gap-filled daily series of revenue, trailing totals and 30-day active customers.

    Each purchase starts an activity interval that ends after 30 days or at the customer's next
    purchase, whichever is earlier. A running sum of +1 at each start and -1 at each end gives the
    exact distinct count without exploding each purchase into 30 windows. The unpartitioned windows
    process at most one row per day.
    """
    daily_purchases = (
        filter_dated_sales(sales)
        .groupBy("customer_id", calendar_date().alias("day"))
        .agg(decimal_sum("total_price").alias("value"))
    )
    next_purchase_date = lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    daily_deltas = (
        daily_purchases.withColumn(
            "expiry", least(next_purchase_date, date_add("day", ACTIVE_WINDOW_DAYS))
        )
        .selectExpr("stack(2, day, 1, value, expiry, -1, NULL) AS (day, joined, value)")
        .groupBy("day")
        .agg(F.sum("joined").alias("joined"), F.sum("value").alias("value"))
    )

    day_window = Window.orderBy("day")
    last_sale_date = F.max(when(isnotnull("value"), col("day"))).over(
        Window.partitionBy()
    )
    intervals = daily_deltas.withColumns(
        {
            "active": F.sum("joined").over(day_window),
            "through": least(date_sub(lead("day").over(day_window), 1), last_sale_date),
        }
    ).filter("day <= through")
    daily_series = intervals.withColumn(
        "offset", explode(sequence(lit(0), datediff("through", "day")))
    ).select(
        date_add("day", "offset").alias("sale_date"),
        when(col("offset") == 0, col("value")).alias("value"),
        "active",
    )

    sale_date_window = Window.orderBy("sale_date")
    return daily_series.select(
        "sale_date",
        to_money("value").alias("revenue"),
        to_money(F.sum("value").over(sale_date_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        to_money(F.sum("value").over(sale_date_window)).alias("revenue_to_date"),
        lag(to_money("value"), YOY_LAG_DAYS)
        .over(sale_date_window)
        .alias("revenue_year_ago"),
        col("active").alias("customers_30d"),
    )


def aggregate_baskets(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate sales into one basket per customer and non-null invoice.

    Returns the earliest timestamp, value, units, distinct product count and any `extra_aggs`.
    """
    return (
        sales.filter("invoice IS NOT NULL")
        .groupBy("customer_id", "invoice")
        .agg(
            F.min("invoicedate").alias("invoicedate"),
            money_sum("total_price").alias("value"),
            F.sum("quantity").alias("units"),
            count_distinct("stockcode").alias("products"),
            *extra_aggs,
        )
    )


def compute_basket_stats_by_month(sales: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of basket value per month."""
    baskets = materialize_to_parquet(
        filter_dated_sales(aggregate_baskets(sales)).select(
            month_start().alias("month"),
            "value",
            "products",
            F.hash("customer_id", "invoice").alias("tie_break"),
        )
    )
    means = baskets.groupBy("month").agg(
        count("*").alias("baskets"),
        safe_divide(decimal_sum("value"), count("*")).alias("avg_value"),
        avg("products").alias("avg_products"),
    )
    deciles = {"median_value": 5, "p90_value": 9}
    percentiles = (
        compute_quantile_bounds(
            baskets, ["month"], ["value", "tie_break"], [*deciles.values()], 10
        )
        .groupBy("month")
        .agg(
            *(
                F.max(when(col("step") == decile, interpolate_quantile("value"))).alias(
                    name
                )
                for name, decile in deciles.items()
            )
        )
    )
    return means.join(percentiles, "month").select(
        period_label("month").alias("period"),
        "baskets",
        "avg_value",
        *deciles,
        "avg_products",
    )


def build_buyer_sketches(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Build line counts and HyperLogLog buyer and order sketches per customer country and month."""
    orders = (
        filter_dated_sales(sales)
        .groupBy("customer_id", "invoice", month_start().alias("month"))
        .count()
    )
    # Add a prefix because the sketch ignores empty strings, which are valid invoice numbers.
    prefixed_invoice = concat(lit("#"), "invoice")
    return (
        lookup_join(orders, customers, "customer_id", skewed_as=sales)
        .groupBy("country", "month")
        .agg(
            F.sum("count").alias("lines"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
            hll_sketch_agg(prefixed_invoice, SKETCH_PRECISION).alias("orders"),
        )
    )


def estimate_distinct_buyers(
    sketches: DataFrame, periods: Column | None = None
) -> DataFrame:
    """Estimate distinct customers and orders per country and period.

    Only the output of `build_buyer_sketches` is needed. `periods` is the array of period labels
    that each `month` rolls up to, so any range of months can be queried. It defaults to the month,
    its year and 'all'.
    """
    if periods is None:
        periods = array(period_label("month"), year_label("month"), lit(ROLLUP_LABEL))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("country", "period")
        .agg(
            F.sum("lines").alias("lines"),
            _estimate_union_cardinality("customers").alias("customers"),
            _estimate_union_cardinality("orders").alias("orders"),
        )
    )


def _estimate_union_cardinality(sketch_col: str) -> Column:
    """Return an aggregate expression that estimates the distinct count across all sketches.

    By default, a sketch uses a running estimate that depends on row order. Merging the sketch with
    itself discards that estimate and forces the order-independent, register-based one.
    """
    merged_sketch = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))


def _build_period_labels(month_col: str) -> Column:
    return array(
        period_label(month_col),
        quarter_label(month_col),
        year_label(month_col),
        lit(ROLLUP_LABEL),
    )


def _explode_periods(df: DataFrame) -> DataFrame:
    """Explode each row into its four periods: month, quarter, year and 'all'."""
    return df.withColumn("period", explode(_build_period_labels("month"))).drop("month")


def _explode_grouping_sets(df: DataFrame) -> DataFrame:
    """Explode each row into the four grouping sets of country and segment."""
    return (
        df.withColumn("by_country", explode(lit([True, False])))
        .withColumn("country", when(col("by_country"), col("country")))
        .withColumn("segment", explode(array("segment", lit(ROLLUP_LABEL))))
    )


def _count_buyers_by_period(orders: DataFrame) -> DataFrame:
    """Count each customer once per period, in the month of their first purchase in that period."""
    customer_months = orders.select(
        "customer_id", "month", "country", "segment"
    ).distinct()
    previous_month = lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    month_transitions = (
        customer_months.withColumn("previous", previous_month)
        .groupBy("country", "segment", "previous", "month")
        .agg(count("*").alias("customers"))
    )
    counted_periods = when(isnull("previous"), array()).otherwise(
        _build_period_labels("previous")
    )
    new_period = explode(array_except(_build_period_labels("month"), counted_periods))
    return month_transitions.select(
        "country", "segment", "customers", new_period.alias("period")
    )
