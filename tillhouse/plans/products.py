"""Product analytics: ABC classification, price outliers, best sellers and product families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, when

from tillhouse.functions.cells import is_filled
from tillhouse.functions.money import decimal_sum, safe_divide, to_money
from tillhouse.operators.components import connected_components
from tillhouse.operators.heavy_hitters import find_heavy_hitters
from tillhouse.operators.joins import LookupTable, lookup_join
from tillhouse.operators.ordering import rank_rows
from tillhouse.scratch import checkpoint

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95
# Ignore descriptions that appear on less than 1/N of a product's lines that have a description.
DESCRIPTION_SHARE_DENOMINATOR = 10


def filter_lines_with_stock_code(sales: DataFrame) -> DataFrame:
    """Return the lines with a non-null `stockcode`, renaming that column to `stock_code`."""
    lines = sales.filter("stockcode IS NOT NULL").drop("stock_code")
    return lines.withColumnRenamed("stockcode", "stock_code")


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank stock codes by revenue: class A until 80% of revenue is reached, B until 95%, then C."""
    product_totals = (
        filter_lines_with_stock_code(sales)
        .groupBy("stock_code")
        .agg(
            F.sum("quantity").alias("units"), decimal_sum("total_price").alias("value")
        )
    )
    ranked = rank_rows(product_totals, [desc("value"), "stock_code"], summing="value")
    scaled_prior_revenue = (col("running") - col("value")) * 100
    total_revenue = col("total")
    abc_class = (
        when(scaled_prior_revenue < total_revenue * CLASS_A_PERCENT, "A")
        .when(scaled_prior_revenue < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stock_code",
        "units",
        to_money("value").alias("revenue"),
        "rank",
        safe_divide("running", "total").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_median_prices(sales: DataFrame, min_sales: int = 5) -> DataFrame:
    """Compute the exact lower median price of each `stockcode` with at least `min_sales` lines."""
    price_counts = (
        sales.filter("stockcode IS NOT NULL").groupBy("stockcode", "price").count()
    )
    ranked = rank_rows(price_counts, ["price"], within=["stockcode"], summing="count")
    is_median = expr("2 * running >= total AND 2 * (running - count) < total")
    return ranked.filter(is_median & (col("total") >= min_sales)).select(
        "stockcode", col("price").alias("usual_price")
    )


def find_price_outliers(sales: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find sales priced more than `factor` times above or below their product's median price."""
    price = col("price")
    median_price = col("usual_price")
    direction = when(price > median_price * factor, "high").when(
        price * factor < median_price, "low"
    )
    output_cols = [
        "invoice",
        "stockcode",
        "invoicedate",
        "customer_id",
        "quantity",
        "price",
    ]
    return (
        lookup_join(sales, compute_median_prices(sales), "stockcode")
        .select(*output_cols, median_price, direction.alias("direction"))
        .filter("direction IS NOT NULL")
    )


def best_sellers(
    sales: DataFrame, min_share: float = 0.002, error: float = 0.0004
) -> DataFrame:
    """Find stock codes on at least `min_share` of lines, counted to within `error` * total lines."""
    heavy_hitters = find_heavy_hitters(sales, "stockcode", min_share, error)
    return heavy_hitters.toDF("stock_code", "lines", "total_lines")


def build_product_families(sales: DataFrame) -> DataFrame:
    """Group stock codes into connected components linked by shared descriptions.

    Each family is identified by its smallest stock code.
    """
    description_totals = checkpoint(
        filter_lines_with_stock_code(sales)
        .groupBy("stock_code", "description")
        .agg(
            count("description").alias("lines"),
            decimal_sum("total_price").alias("value"),
        )
    )
    product_lookup = LookupTable(
        description_totals.groupBy("stock_code").agg(
            F.sum("lines").alias("described"), F.sum("value").alias("revenue")
        ),
        "stock_code",
    )
    frequent_descriptions = product_lookup.join(description_totals).filter(
        is_filled(col("description"))
        & (col("lines") * DESCRIPTION_SHARE_DENOMINATOR >= col("described"))
    )
    # Linking each code to its description's smallest code gives the same components as all pairs.
    min_codes = frequent_descriptions.groupBy("description").agg(
        F.min("stock_code").alias("first_code")
    )
    edges = lookup_join(frequent_descriptions, min_codes, "description").select(
        "stock_code", "first_code"
    )
    edges = edges.filter("stock_code <> first_code").distinct()
    components = connected_components(edges).toDF("stock_code", "root")

    members = product_lookup.table.join(components, "stock_code", "left").withColumn(
        "family", coalesce("root", "stock_code")
    )
    families = members.groupBy("family").agg(
        count("*").alias("family_size"),
        to_money(F.sum("revenue")).alias("family_revenue"),
    )
    return lookup_join(members, families, "family").select(
        "stock_code", *families.columns
    )
