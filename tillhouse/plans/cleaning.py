"""Clean bronze invoice lines into sales and audit the rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from tillhouse.functions import rules
from tillhouse.functions.money import line_total
from tillhouse.schemas import LINE_COLUMNS, require_columns


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Filter invoice lines to valid sales, cast them to silver types and add `total_price`.

    Duplicates and extra columns are preserved. Returns are dropped, not netted against sales.
    """
    require_columns(lines, LINE_COLUMNS, "the invoice lines")
    return cast_types(lines.filter(rules.is_sale())).withColumn(
        "total_price", line_total()
    )


def extract_returns(lines: DataFrame) -> DataFrame:
    """Filter invoice lines to returns, with the sales schema and a negative `total_price`."""
    return cast_types(lines.filter(rules.is_return())).withColumn(
        "total_price", line_total()
    )


def cast_types(lines: DataFrame) -> DataFrame:
    """Cast lines that have a customer to silver types, truncating `customer_id` toward zero."""
    return lines.withColumns(
        {
            "invoice": col("invoice").cast("string"),
            "invoicedate": col("invoicedate").cast("timestamp_ntz"),
            "customer_id": col("customer_id").try_cast("bigint"),
        }
    )


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Return the sales with a non-null `invoicedate`."""
    return sales.filter("invoicedate IS NOT NULL")


def extract_feed_sales(feed: DataFrame) -> DataFrame:
    """Extract deduplicated sales from feed messages; redelivered messages are exact duplicates."""
    return clean_transactions(feed).distinct()


def convert_orders_to_lines(
    orders: DataFrame, invoice: str, customer: str, time: str, amount: str
) -> DataFrame:
    """Map an external order table to invoice lines, with one line of quantity 1 per order."""
    null_string = lit(None).cast("string")
    column_mapping = {
        "invoice": col(invoice),
        "quantity": lit(1).cast("bigint"),
        "invoicedate": col(time),
        "price": col(amount).cast("double"),
        "customer_id": col(customer),
    }
    return orders.select(
        *(column_mapping.get(name, null_string).alias(name) for name in LINE_COLUMNS)
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not valid sales, with the first failed rule as `reason`."""
    require_columns(lines, LINE_COLUMNS, "the invoice lines")
    return lines.filter(~rules.is_sale()).withColumns(
        {
            "price": rules.finite_or_null("price"),
            "customer_id": rules.finite_or_null("customer_id"),
            "reason": rules.rejection_reason(),
        }
    )


def row_audit(lines: DataFrame) -> DataFrame:
    """Count the input, removed and output rows of each cleaning rule in a single scan."""
    step_counts, passes_prior_rules = [], lit(True)
    for step, (rule_name, passes_rule) in enumerate(
        rules.cleaning_rules().items(), start=1
    ):
        step_counts.append(
            struct(
                lit(step).alias("step"),
                lit(rule_name).alias("rule"),
                count_if(passes_prior_rules).alias("rows_in"),
                count_if(passes_prior_rules & ~passes_rule).alias("removed"),
                count_if(passes_prior_rules & passes_rule).alias("rows_out"),
                count_if(~passes_rule).alias("breaking"),
            )
        )
        passes_prior_rules &= passes_rule
    return lines.agg(array(*step_counts).alias("steps")).select(inline("steps"))
