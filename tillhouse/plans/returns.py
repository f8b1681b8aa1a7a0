"""Reconcile returns, which are excluded from the cleaned tables, with the original sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, struct

from tillhouse.functions import rules
from tillhouse.functions.money import line_total, money_sum, safe_divide
from tillhouse.operators.asof import asof_join
from tillhouse.plans.products import filter_lines_with_stock_code
from tillhouse.scratch import checkpoint

PURCHASE_JOIN_KEYS = ("customer_id", "stockcode")


def match_returns_to_sales(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """As-of join each return to the latest sale for the same customer and stock code, if any.

    Only sales at or before the return time can match. Timestamp ties are broken by the smallest
    invoice number (nulls last), then by the lowest price.
    """
    returns = checkpoint(
        returns.select("invoice", *PURCHASE_JOIN_KEYS, "invoicedate", "quantity")
    )
    sale_payload = struct(isnull("invoice").alias("unnumbered"), "invoice", "price")
    return asof_join(
        returns, sales, PURCHASE_JOIN_KEYS, "invoicedate", sale_payload
    ).select(
        col("invoice").alias("return_invoice"),
        "customer_id",
        col("stockcode").alias("stock_code"),
        col("invoicedate").alias("returned_at"),
        (-col("quantity")).alias("units"),
        col("match.payload.invoice").alias("sale_invoice"),
        col("match.time").alias("sold_at"),
        col("match.payload.price").alias("sale_price"),
    )


def compute_product_return_rates(lines: DataFrame) -> DataFrame:
    """Compute units sold and returned, return rate and net revenue per stock code in one scan."""
    quantity = col("quantity")
    product_totals = (
        filter_lines_with_stock_code(lines.filter(rules.is_sale() | rules.is_return()))
        .withColumn("total_price", line_total())
        .groupBy("stock_code")
        .agg(
            F.sum(greatest(quantity, lit(0))).alias("units_sold"),
            F.sum(greatest(-quantity, lit(0))).alias("units_returned"),
            money_sum("total_price").alias("net_revenue"),
        )
    )
    return_rate = safe_divide("units_returned", "units_sold").alias("return_rate")
    return product_totals.select(
        "stock_code", "units_sold", "units_returned", return_rate, "net_revenue"
    )
