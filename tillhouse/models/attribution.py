"""Infer the customer for invoice lines that cleaning drops only for a missing customer ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions import rules
from tillhouse.functions.money import decimal_sum, line_total, safe_divide, to_money
from tillhouse.operators.joins import LookupTable, lookup_join
from tillhouse.operators.labels import weighted_mode
from tillhouse.plans.cleaning import clean_transactions
from tillhouse.scratch import materialize_to_parquet
from tillhouse.session import run_concurrently

# Store shares as integer millionths so that sums do not depend on aggregation order.
SHARE_SCALE = 1_000_000


def attribute_guest_invoices(
    lines: DataFrame, min_confidence: float = 0.2
) -> DataFrame:
    """Return the count and value of guest lines per invoice, with a suggested `customer_id`.

    `evidence` is the attribution method. It is 'same_invoice' if other lines on the invoice have a
    customer ID; `confidence` is then that customer's share of those lines. Otherwise it is
    'usual_products' if one customer's share of each product's sales in the invoice's country,
    averaged over the invoice's products, is at least `min_confidence`; `confidence` is that mean
    share. If neither applies, all three columns are null. Guest lines with a null invoice number
    are excluded.
    """
    # Hash (stockcode, country) into a compact join key that is null-safe on country.
    product_key = when(isnotnull("stockcode"), xxhash64("stockcode", "country")).alias(
        "product"
    )
    sales = clean_transactions(lines)
    guest_items, purchase_counts = run_concurrently(
        lines.sparkSession,
        lambda: materialize_to_parquet(
            lines.filter(rules.is_guest_sale() & isnotnull("invoice"))
            .withColumn("total_price", line_total())
            .groupBy("invoice", product_key)
            .agg(count("*").alias("lines"), decimal_sum("total_price").alias("value"))
        ),
        lambda: materialize_to_parquet(
            sales.groupBy(product_key, "customer_id").count().dropna()
        ),
    )
    guest_invoices = LookupTable(
        guest_items.groupBy("invoice").agg(
            F.sum("lines").alias("lines"),
            to_money(F.sum("value")).alias("value"),
            count("product").alias("products"),
        ),
        "invoice",
    )
    customer_line_counts = (
        guest_invoices.join(sales, "left_semi")
        .groupBy("invoice", "customer_id")
        .count()
    )
    invoice_matches = customer_line_counts.groupBy("invoice").agg(
        struct(
            weighted_mode("customer_id", "count").alias("customer_id"),
            safe_divide(F.max("count"), F.sum("count")).alias("confidence"),
            lit("same_invoice").alias("evidence"),
        ).alias("by_invoice")
    )
    baskets = guest_invoices.join(guest_items.select("invoice", "product").dropna())
    candidates = _find_candidate_customers(
        baskets.drop("lines", "value"), purchase_counts, min_confidence
    )
    product_matches = candidates.groupBy("invoice").agg(
        struct(
            weighted_mode("customer_id", "confidence").alias("customer_id"),
            F.max("confidence").alias("confidence"),
            lit("usual_products").alias("evidence"),
        ).alias("by_products")
    )
    return (
        guest_invoices.table.join(invoice_matches, "invoice", "left")
        .join(product_matches, "invoice", "left")
        .withColumn("suggestion", coalesce("by_invoice", "by_products"))
        .select("invoice", "lines", "value", "suggestion.*")
    )


def _find_candidate_customers(
    baskets: DataFrame, purchase_counts: DataFrame, min_confidence: float
) -> DataFrame:
    """Return all (invoice, customer) pairs with a mean product share of at least `min_confidence`.

    Joining each product to all its buyers would approach a cross join, so candidates are pruned
    first. A mean can reach the threshold only if shares of at least half the threshold contribute
    at least half of it. There are at most 2/threshold such buyers per product and candidates per
    invoice. Only those candidates are fully scored, and the pruning causes no false negatives.
    """
    product_totals = purchase_counts.groupBy("product").agg(
        F.sum("count").alias("total")
    )
    shares = lookup_join(purchase_counts, product_totals, "product").select(
        "product",
        "customer_id",
        floor(safe_divide("count", "total") * SHARE_SCALE).alias("share"),
    )
    group_keys = ["invoice", "products", "customer_id"]
    confidence = (F.sum("share") / col("products") / SHARE_SCALE).alias("confidence")
    high_shares = shares.filter(col("share") >= min_confidence / 2 * SHARE_SCALE)
    candidates = (
        lookup_join(baskets, high_shares, "product")
        .groupBy(*group_keys)
        .agg(confidence)
        .filter(col("confidence") >= min_confidence / 2)
    )
    candidate_items = lookup_join(
        baskets, candidates.select("invoice", "customer_id"), "invoice"
    )
    scored_candidates = (
        lookup_join(candidate_items, shares, ["product", "customer_id"])
        .groupBy(*group_keys)
        .agg(confidence)
    )
    return scored_candidates.filter(col("confidence") >= min_confidence)
