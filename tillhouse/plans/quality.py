"""Data quality checks: duplicates, column profiling, label conflicts and revenue reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnan,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    trim,
    when,
)

from tillhouse.functions import rules
from tillhouse.functions.dates import month_start, period_label
from tillhouse.functions.money import decimal_sum, line_total, safe_divide, to_money
from tillhouse.operators.deduplication import count_row_occurrences
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.labels import weighted_mode
from tillhouse.plans.star import filter_sales_with_product
from tillhouse.schemas import LINE_COLUMNS, LINE_TYPES
from tillhouse.scratch import checkpoint


def repeated_lines(sales: DataFrame) -> DataFrame:
    """Find duplicate sales lines and the revenue added by the extra copies."""
    duplicates = count_row_occurrences(sales.select(*LINE_COLUMNS)).filter("copies > 1")
    extra_units = (col("copies") - 1).cast("double") * col("quantity")
    return duplicates.withColumn("surplus_revenue", line_total(extra_units))


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Find uploads byte-identical to an earlier one; loading both would double-count sales."""
    upload_cols = ["workbook_id", "file_name", "modified_at"]
    digests = checkpoint(
        uploads.filter("length(content) > 0").select(
            *upload_cols, sha2("content", 256).alias("digest")
        )
    )
    earliest = F.min(struct("modified_at", "workbook_id", "file_name"))
    originals = digests.groupBy("digest").agg(
        earliest["workbook_id"].alias("original_id"),
        earliest["file_name"].alias("original_name"),
        count("*").alias("copies"),
    )
    duplicates = lookup_join(digests, originals.filter("copies > 1"), "digest")
    return duplicates.filter("workbook_id <> original_id").drop("digest", "copies")


def profile_bronze(lines: DataFrame) -> DataFrame:
    """Profile missing values, cardinality, skew and whitespace padding per standard column.

    Each scan reads only one column.
    """
    return reduce(
        DataFrame.unionByName, (_profile_column(lines, name) for name in LINE_COLUMNS)
    )


def find_label_conflicts(sales: DataFrame) -> DataFrame:
    """List conflicting countries per customer and conflicting descriptions per stock code."""
    label_counts = checkpoint(
        _count_labels(sales, "customer", "customer_id", "country").unionByName(
            _count_labels(sales, "product", "stockcode", "description")
        )
    )
    entity_stats = label_counts.groupBy("kind", "entity").agg(
        count("*").alias("labels"),
        F.sum("lines").alias("total"),
        weighted_mode("label", "lines").alias("kept"),
    )
    return lookup_join(
        label_counts, entity_stats.filter("labels > 1"), ["kind", "entity"]
    ).select(
        *label_counts.columns,
        safe_divide("lines", "total").alias("share"),
        (col("label") == col("kept")).alias("chosen"),
    )


def reconcile_revenue(lines: DataFrame) -> DataFrame:
    """Break down each month's total line value into guest, rejected and reported revenue."""
    line_status = (
        when(rules.is_sale(), "sale")
        .when(rules.has_customer(), "rejected")
        .otherwise("guest")
    )
    # A sale with a description adds its own code to the product dimension; only look up the rest.
    lookup_code = when(isnull("description"), col("stockcode")).alias("stockcode")
    is_described = (isnotnull("stockcode") & isnotnull("description")).alias(
        "described"
    )
    subtotals = (
        lines.withColumn("total_price", line_total(price=rules.finite_or_null("price")))
        .groupBy(
            month_start().alias("month"),
            line_status.alias("fate"),
            is_described,
            lookup_code,
        )
        .agg(decimal_sum("total_price").alias("value"))
    )
    products = (
        filter_sales_with_product(lines.filter(rules.is_sale()))
        .select("stockcode")
        .distinct()
    )
    joined = subtotals.join(
        products.withColumn("found", lit(True)), "stockcode", "left"
    )
    metric_filters = {
        "bronze_value": lit(True),
        "guest_value": expr("fate = 'guest'"),
        "rejected_value": expr("fate = 'rejected'"),
        "fact_revenue": expr("fate = 'sale'"),
        "product_revenue": expr("fate = 'sale' AND (described OR found)"),
    }
    monthly_totals = joined.groupBy("month").agg(
        *(
            to_money(F.sum(when(condition, col("value")))).alias(name)
            for name, condition in metric_filters.items()
        )
    )
    period = coalesce(period_label("month"), lit("undated"))
    return monthly_totals.select(period.alias("period"), *metric_filters)


def _profile_column(lines: DataFrame, col_name: str) -> DataFrame:
    value = col(col_name)
    row_count = col("count")
    zero = lit(0)
    is_present = value.isNotNull()
    max_length = lit(None).cast("int")
    padded_count = lit(None).cast("bigint")
    if LINE_TYPES[col_name] == "double":
        is_present &= ~isnan(value)
    if LINE_TYPES[col_name] == "string":
        max_length = F.max(char_length(value))
        padded_count = coalesce(F.sum(when(value != trim(value), row_count)), zero)
    return (
        lines.groupBy(col_name)
        .count()
        .agg(
            lit(col_name).alias("column_name"),
            coalesce(F.sum(row_count), zero).alias("row_count"),
            coalesce(F.sum(when(~is_present, row_count)), zero).alias("missing"),
            count_if(is_present).alias("distinct_values"),
            coalesce(F.max(when(is_present, row_count)), zero).alias("top_count"),
            max_length.alias("max_length"),
            padded_count.alias("padded"),
        )
    )


def _count_labels(
    sales: DataFrame, entity_type: str, entity_col: str, label_col: str
) -> DataFrame:
    label_counts = (
        sales.select(entity_col, label_col)
        .dropna()
        .groupBy(entity_col, label_col)
        .count()
    )
    return label_counts.select(
        lit(entity_type), col(entity_col).cast("string"), label_col, "count"
    ).toDF("kind", "entity", "label", "lines")
