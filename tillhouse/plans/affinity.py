"""Market basket analysis and purchase-based customer similarity."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, get, lit, size

from tillhouse.functions.money import safe_divide
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.similarity import find_similar_sets
from tillhouse.scratch import materialize_to_parquet

MAX_BUNDLE_SIZE = 4


def build_basket_items(sales: DataFrame) -> DataFrame:
    """Materialize the distinct (invoice, stock code) pairs as `basket` and `item`."""
    basket_items = sales.select("invoice", "stockcode").dropna().distinct()
    return materialize_to_parquet(basket_items.toDF("basket", "item"))


def find_product_pairs(sales: DataFrame, min_invoices: int = 3) -> DataFrame:
    """Find stock code pairs on at least `min_invoices` invoices, with confidence and lift."""
    basket_items = build_basket_items(sales)
    invoice_count = basket_items.agg(count_distinct("basket")).scalar()
    pairs = find_frequent_pairs(basket_items, min_invoices)
    product_of_counts = col("invoices_a").cast("double") * col("invoices_b")
    return pairs.toDF(
        "code_a", "code_b", "together", "invoices_a", "invoices_b"
    ).withColumns(
        {
            "confidence": safe_divide("together", "invoices_a"),
            "lift": safe_divide(
                col("together").cast("double") * invoice_count, product_of_counts
            ),
        }
    )


def find_frequent_bundles(
    sales: DataFrame, min_support: Fraction = Fraction("0.005"), min_invoices: int = 5
) -> DataFrame:
    """Find itemsets of two to four stock codes that meet both `min_support` and `min_invoices`."""
    basket_items = build_basket_items(sales)
    invoice_count = basket_items.select("basket").distinct().count()
    min_count = max(min_invoices, math.ceil(min_support * invoice_count))
    return find_frequent_itemsets(basket_items, min_count, MAX_BUNDLE_SIZE).select(
        *(
            get("items", index).alias(f"code_{index + 1}")
            for index in range(MAX_BUNDLE_SIZE)
        ),
        size("items").alias("size"),
        col("baskets").alias("invoices"),
        safe_divide("baskets", lit(invoice_count)).alias("support"),
    )


def find_similar_customers(
    sales: DataFrame, min_jaccard: Fraction = Fraction(1, 2), min_codes: int = 5
) -> DataFrame:
    """Find all customer pairs whose sets of stock codes have Jaccard similarity >= `min_jaccard`."""
    purchases = (
        sales.select("customer_id", "stockcode")
        .dropna()
        .distinct()
        .toDF("owner", "token")
    )
    pairs = find_similar_sets(materialize_to_parquet(purchases), min_jaccard, min_codes)
    return pairs.toDF("customer_a", "customer_b", "shared", "jaccard")
