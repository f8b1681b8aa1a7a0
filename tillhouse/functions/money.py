"""Money arithmetic.

Floating-point sums depend on row order, which Spark doesn't guarantee, and a difference in the
last bit can move a customer across a quintile boundary. Amounts are therefore rounded half up
to four decimal places, summed exactly, and cast back to doubles only for output.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_divide

from tillhouse.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,4)"
BILLION = 1_000_000_000
# The largest amount that fits in a bigint when divided by `BILLION`.
MAX_AMOUNT = 9e27


def line_total(
    quantity: ColumnOrName = "quantity", price: ColumnOrName = "price"
) -> Column:
    """Multiply quantity by unit price without rounding."""
    return as_column(quantity) * as_column(price)


def to_decimal(amount: str) -> Column:
    """Cast a double to a decimal, rounded half up to four places. Fails beyond `MAX_AMOUNT`."""
    return expr(_decimal_cast_sql(amount))


def decimal_sum(amount: str) -> Column:
    """Sum amounts rounded as in `to_decimal`, returning a decimal for further aggregation.

    Casting and adding a wide decimal per row would triple the scan time. Each amount is instead
    summed as integers: whole billions, plus the remainder in ten-thousandths, which is split in
    two to avoid overflow over trillions of rows. Only very large amounts and values close to a
    rounding tie use the decimal cast.
    """
    scaled = f"{amount} * 10000"
    decimal = _decimal_cast_sql(amount)
    remainder = f"mod({decimal}, {BILLION})"
    use_fast_path = (
        f"abs({amount}) < {BILLION} AND abs({scaled} - rint({scaled})) < 0.25"
    )
    scaled_remainder = (
        f"if({use_fast_path}, bigint(rint({scaled})), bigint({remainder} * 10000))"
    )
    billions = f"if({use_fast_path}, 0, bigint(({decimal} - {remainder}) / {BILLION}))"
    high, middle, low = (
        f"CAST(sum({part}) AS DECIMAL(19))"
        for part in (
            billions,
            f"shiftright({scaled_remainder}, 16)",
            f"{scaled_remainder} & 65535",
        )
    )
    return expr(
        f"CAST({high} * {BILLION} + ({middle} * 65536 + {low}) * 0.0001 AS {MONEY_TYPE})"
    )


def to_money(total: ColumnOrName) -> Column:
    """Cast a decimal total to a double for output, replacing null with 0."""
    return coalesce(as_column(total).cast("double"), lit(0.0))


def money_sum(amount: str) -> Column:
    """Sum double amounts with exact decimal arithmetic and return a double."""
    return to_money(decimal_sum(amount))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null when `denominator` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def _decimal_cast_sql(amount: str) -> str:
    """Build a range-checked SQL cast. A plain cast turns infinity into null, which sums skip."""
    error = f"raise_error(concat('the amount ', {amount}, ' is too large to be summed exactly'))"
    return f"CAST(if(abs({amount}) > {MAX_AMOUNT}D, {error}, {amount}) AS {MONEY_TYPE})"
