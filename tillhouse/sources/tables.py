"""Core warehouse table definitions. Tables written by only one job are declared in that job."""

from dataclasses import dataclass

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Table:
    """A warehouse table definition, identified by layer and name.

    If `schema` is omitted, it is read from the table's files. Tables that support upserts set
    `keys`, and tables that streams read by time range set the `time` column.
    """

    layer: str
    name: str
    schema: str | None = None
    keys: tuple[str, ...] = ()
    time: str | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


# These two tables preserve any extra columns from the source sheets, so they have no fixed schema.
RAW_LINES = Table("bronze", "raw_lines")
CLEANED_TRANSACTIONS = Table("silver", "cleaned_transactions")

DIM_CUSTOMER = Table("gold", "dim_customer", "customer_id bigint, country string")
DIM_PRODUCT = Table(
    "gold", "dim_product", "product_id bigint, stock_code string, description string"
)
DIM_DATE = Table(
    "gold",
    "dim_date",
    "date_id bigint, full_date date, day int, month int, year int, quarter int",
)
FACT_ORDER_LINE = Table(
    "gold",
    "fact_order_line",
    "order_line_id bigint, invoice_no string, customer_id bigint, product_id bigint, "
    "invoice_date_id bigint, quantity bigint, unit_price double, line_total double",
)
FACT_RFM_CUSTOMER = Table(
    "gold",
    "fact_rfm_customer",
    "rfm_id bigint, customer_id bigint, snapshot_date_id bigint, "
    "recency bigint, frequency bigint, monetary double, "
    "recency_score bigint, frequency_score bigint, monetary_score bigint, "
    "rfm_score string, segment string",
)

STAR_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, FACT_ORDER_LINE, FACT_RFM_CUSTOMER)
CORE_TABLES = (RAW_LINES, CLEANED_TRANSACTIONS, *STAR_TABLES)
