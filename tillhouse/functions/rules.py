"""Rules that classify invoice lines as sales or returns. Predicates never evaluate to null.

NaN is checked explicitly even though the range checks exclude it: Parquet statistics may ignore
NaN, so pushing down a negated range check alone could skip those rows.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, when

from tillhouse.functions.columns import ColumnOrName, as_column

CREDIT_NOTE_PREFIX = "C"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def has_customer() -> Column:
    """Check that the customer ID is non-null and fits in a bigint."""
    in_range = "customer_id >= -pow(2, 63) AND customer_id < pow(2, 63) AND NOT isnan(customer_id)"
    return expr(
        f"customer_id IS NOT NULL AND (typeof(customer_id) = 'bigint' OR ({in_range}))"
    )


def has_positive_quantity() -> Column:
    """Check that the quantity is positive, which excludes returns and write-offs."""
    return expr("quantity IS NOT NULL AND quantity > 0")


def has_positive_price() -> Column:
    """Check that the price is positive and finite."""
    return expr(
        "price IS NOT NULL AND price > 0 AND price < double('inf') AND NOT isnan(price)"
    )


def is_not_cancelled() -> Column:
    """Check that the invoice is null or has no credit note prefix (case-sensitive, untrimmed)."""
    return expr(
        f"invoice IS NULL OR NOT startswith(string(invoice), '{CREDIT_NOTE_PREFIX}')"
    )


def cleaning_rules() -> dict[str, Column]:
    """Return the ordered predicates that a sale must satisfy, keyed by rejection reason."""
    return {
        "no_customer": has_customer(),
        "bad_quantity": has_positive_quantity(),
        "bad_price": has_positive_price(),
        "cancelled": is_not_cancelled(),
    }


def is_sale() -> Column:
    """Check all cleaning rules, using plain comparisons to allow predicate pushdown."""
    return reduce(operator.and_, cleaning_rules().values())


def is_guest_sale() -> Column:
    """Check that the line has no valid customer ID but passes all other cleaning rules."""
    return (
        ~has_customer()
        & has_positive_quantity()
        & has_positive_price()
        & is_not_cancelled()
    )


def is_return() -> Column:
    """Check for a valid customer ID, negative quantity and positive price, on any invoice type."""
    return (
        has_customer()
        & expr("quantity IS NOT NULL AND quantity < 0")
        & has_positive_price()
    )


def rejection_reason() -> Column:
    """Return the reason for the first failed cleaning rule, or null for a valid sale."""
    return coalesce(*(when(~rule, reason) for reason, rule in cleaning_rules().items()))
