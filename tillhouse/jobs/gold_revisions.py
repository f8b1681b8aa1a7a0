"""Propagate invoice revisions to the star schema, preserving the surrogate keys of retained rows.

All changes are first computed against the unmodified gold tables and staged in the `pending`
layer. Applying them is idempotent, so a rerun after an interruption starts by reapplying them.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, row_number, struct, when

from tillhouse.errors import TillhouseError
from tillhouse.functions.dates import calendar_parts, today_utc
from tillhouse.jobs.silver import merge_revisions
from tillhouse.jobs.star_updates import appended_lines
from tillhouse.operators.joins import LookupTable, lookup_join, filter_history_by_keys
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.plans import reports, rfm, star
from tillhouse.scratch import checkpoint
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import (
    CLEANED_TRANSACTIONS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDER_LINE,
    FACT_RFM_CUSTOMER,
    Table,
)
from tillhouse.sources.warehouse import Warehouse, source_file_filter, source_file

CHANGED_CUSTOMERS = Table(
    "gold",
    "changed_customers",
    "customer_id bigint, change string, country string, recency bigint, frequency bigint, "
    "monetary double, rfm_score string, segment string, previous_segment string",
)
# Upserts and deletes for the order line fact table, keyed by `order_line_id`.
STAGED_LINE_CHANGES = Table(
    "pending", "line_changes", f"{FACT_ORDER_LINE.schema}, is_removal boolean"
)
OVERWRITTEN_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, FACT_RFM_CUSTOMER)
SURROGATE_KEY_TABLES = {
    "product_id": DIM_PRODUCT,
    "date_id": DIM_DATE,
    "rfm_id": FACT_RFM_CUSTOMER,
    "order_line_id": FACT_ORDER_LINE,
}
TRACKED_COLUMNS = ("country", *rfm.MEASURE_COLUMNS, "rfm_score")
PREPARED, APPLIED = "prepared.json", "applied"


def apply_revisions(
    warehouse: Warehouse, revisions: DataFrame, run_date: date | None = None
) -> dict[str, int]:
    """Merge `revisions` into silver and update gold to match a rebuild, except for surrogate keys.

    `gold.changed_customers` lists the customers added, removed or updated by the latest revisions
    that changed any data. Returns the invoice counts from the merge.
    """
    warehouse.recover(FACT_ORDER_LINE)
    if not appended_lines(warehouse).isEmpty():
        raise TillhouseError(
            "the line fact holds lines from the feed; build the gold layer first"
        )
    runs_dir = warehouse.root / "_revisions"
    run_ids = [
        run_id for run_id in runs_dir.names() if (runs_dir / run_id).has(PREPARED)
    ]
    max_ids = dict.fromkeys(SURROGATE_KEY_TABLES, 0)
    if run_ids:
        _apply_staged_changes(warehouse, runs_dir / run_ids[-1])
        max_ids = (runs_dir / run_ids[-1]).read_note(PREPARED)
    for id_col, table in SURROGATE_KEY_TABLES.items():
        max_ids[id_col] = max(
            max_ids[id_col], warehouse.read(table).agg(F.max(id_col)).first()[0] or 0
        )

    merge_counts = merge_revisions(warehouse, revisions)
    _stage_changes(warehouse, revisions, run_date or today_utc(), max_ids)
    run_dir = runs_dir / f"{len(run_ids):06d}"
    run_dir.write_note(PREPARED, max_ids)
    _apply_staged_changes(warehouse, run_dir)
    return merge_counts


def _stage_changes(
    warehouse: Warehouse, revisions: DataFrame, run_date: date, max_ids: dict[str, int]
) -> None:
    def assign_surrogate_keys(
        df: DataFrame, natural_key: str, id_col: str
    ) -> DataFrame:
        existing_keys = warehouse.read(SURROGATE_KEY_TABLES[id_col]).select(
            natural_key, id_col
        )
        joined = checkpoint(df.join(existing_keys, natural_key, "left"))
        new_rows = add_row_numbers(
            joined.filter(isnull(id_col)).drop(id_col),
            id_col,
            [natural_key],
            max_ids[id_col],
        )
        return joined.filter(isnotnull(id_col)).unionByName(new_rows)

    sales = warehouse.read(CLEANED_TRANSACTIONS)
    full_dates = star.dim_date(sales, run_date).select("full_date")
    customers, products, dates, scores = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(star.build_dim_customer(sales)),
        lambda: assign_surrogate_keys(
            star.resolve_product_descriptions(sales), "stock_code", "product_id"
        ),
        lambda: assign_surrogate_keys(full_dates, "full_date", "date_id"),
        lambda: assign_surrogate_keys(
            rfm.score_customers(rfm.rfm_measures(sales)), "customer_id", "rfm_id"
        ),
    )
    old_rfm = reports.build_customer_rfm(
        warehouse.read(FACT_RFM_CUSTOMER), warehouse.read(DIM_CUSTOMER)
    )
    snapshot_scores = star.with_snapshot_id(scores, dates, run_date)
    outputs = {
        DIM_CUSTOMER: customers,
        DIM_PRODUCT: products.select("product_id", "stock_code", "description"),
        DIM_DATE: dates.select("date_id", "full_date", *calendar_parts("full_date")),
        FACT_RFM_CUSTOMER: snapshot_scores.select(*star.RFM_FACT_COLUMNS),
        CHANGED_CUSTOMERS: _changed_customers(
            old_rfm, reports.build_customer_rfm(scores, customers)
        ),
        STAGED_LINE_CHANGES: _line_changes(
            warehouse, revisions, products, dates, max_ids["order_line_id"]
        ),
    }
    writes = (
        partial(warehouse.replace, _staging_table(table), df)
        for table, df in outputs.items()
    )
    run_concurrently(warehouse.spark, *writes)


def _apply_staged_changes(warehouse: Warehouse, run_dir: Folder) -> None:
    if run_dir.has(APPLIED):
        return
    lines = warehouse.read(FACT_ORDER_LINE)
    changes = warehouse.read(STAGED_LINE_CHANGES)
    changed_ids = LookupTable(
        changes.select("order_line_id"), "order_line_id", stored=True
    )
    if not changed_ids.is_empty:
        matched_lines = changed_ids.join(
            lines.select("order_line_id", source_file().alias("file"))
        )
        affected_files = [
            row.file for row in matched_lines.select("file").distinct().collect()
        ]
        unchanged_lines = changed_ids.join(
            lines.filter(source_file_filter(affected_files)), "left_anti"
        )
        upserts = changes.filter("NOT is_removal").drop("is_removal")
        warehouse.swap(
            FACT_ORDER_LINE, affected_files, unchanged_lines.unionByName(upserts)
        )

    has_changes = not (
        changed_ids.is_empty
        and warehouse.read(_staging_table(CHANGED_CUSTOMERS)).isEmpty()
    )
    report_tables = (
        (CHANGED_CUSTOMERS,)
        if has_changes or not warehouse.has(CHANGED_CUSTOMERS)
        else ()
    )
    writes = (
        partial(warehouse.replace, t, warehouse.read(_staging_table(t)))
        for t in OVERWRITTEN_TABLES + report_tables
    )
    run_concurrently(warehouse.spark, *writes)
    run_dir.mark(APPLIED)


def _staging_table(table: Table) -> Table:
    return Table(STAGED_LINE_CHANGES.layer, table.name, table.schema)


def _changed_customers(old_rfm: DataFrame, new_rfm: DataFrame) -> DataFrame:
    old_values = struct(*TRACKED_COLUMNS).alias("was")
    baseline = old_rfm.select(
        "customer_id", old_values, col("segment").alias("previous_segment")
    )
    change_type = (
        when(isnull("previous_segment"), "added")
        .when(isnull("segment"), "removed")
        .when(struct(*TRACKED_COLUMNS) != col("was"), "updated")
    )
    return (
        new_rfm.join(baseline, "customer_id", "full")
        .select(
            "customer_id",
            change_type.alias("change"),
            *TRACKED_COLUMNS,
            "segment",
            "previous_segment",
        )
        .filter("change IS NOT NULL")
    )


def _line_changes(
    warehouse: Warehouse,
    revisions: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    max_id: int,
) -> DataFrame:
    """Compute upserts and deletes for the order line fact table.

    Invoices that differ from silver have all their lines replaced. For other invoices, only the
    product key can change.
    """
    lines = warehouse.read(FACT_ORDER_LINE)
    sales = warehouse.read(CLEANED_TRANSACTIONS)
    revised_keys = revisions.selectExpr("invoice", "invoice AS invoice_no")
    old_lines = checkpoint(filter_history_by_keys(lines, revised_keys, "invoice_no"))
    new_lines = checkpoint(
        star.build_order_lines(
            filter_history_by_keys(sales, revised_keys, "invoice"), products, dates
        )
    )
    signed_lines = new_lines.withColumn("sign", lit(1)).union(
        old_lines.select(*new_lines.columns, lit(-1))
    )
    differences = (
        signed_lines.groupBy(*new_lines.columns)
        .agg(F.sum("sign").alias("net"))
        .filter("net <> 0")
    )
    changed_invoices = LookupTable(
        differences.select("invoice_no").distinct(), "invoice_no"
    )

    inserts = add_row_numbers(
        changed_invoices.join(new_lines, "left_semi"), "order_line_id", after=max_id
    )
    updates = _remap_product_keys(
        changed_invoices.join(lines, "left_anti"),
        changed_invoices.join(
            star.with_date_id(star.build_gold_lines(sales), dates), "left_anti"
        ),
        warehouse.read(DIM_PRODUCT),
        products,
    )
    upserts = inserts.unionByName(updates)
    deletes = changed_invoices.join(old_lines, "left_semi").withColumn(
        "is_removal", lit(True)
    )
    return deletes.unionByName(upserts.withColumn("is_removal", lit(False)))


def _remap_product_keys(
    lines: DataFrame, sales: DataFrame, old_products: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Return the `lines` whose product was added to or removed from the dimension, with new keys.

    The fact table has no stock codes, so lines with a null product key are matched to `sales` on
    all other columns. Duplicate matches are interchangeable, so any one-to-one pairing is valid.
    """
    removed_products = old_products.join(
        new_products, "product_id", "left_anti"
    ).select("product_id")
    orphaned_lines = lookup_join(lines, removed_products, "product_id").withColumn(
        "product_id", lit(None).cast("bigint")
    )

    added_products = new_products.join(old_products, "product_id", "left_anti").select(
        "stock_code", "product_id"
    )
    join_key = struct(
        *(name for name in star.ORDER_LINE_COLUMNS if name != "product_id")
    )
    product_mapping = lookup_join(sales, added_products, "stock_code").select(
        join_key.alias("rest"), "product_id"
    )
    product_mapping = checkpoint(product_mapping)
    unmapped_lines = (
        lines.filter("product_id IS NULL")
        .drop("product_id")
        .withColumn("rest", join_key)
    )
    unmapped_lines = filter_history_by_keys(
        unmapped_lines, product_mapping, "rest"
    ).withColumn("turn", _occurrence_number("order_line_id"))
    remapped_lines = unmapped_lines.join(
        product_mapping.withColumn("turn", _occurrence_number("product_id")),
        ["rest", "turn"],
    )
    return orphaned_lines.unionByName(remapped_lines.drop("rest", "turn"))


def _occurrence_number(order_by: str) -> Column:
    return row_number().over(Window.partitionBy("rest").orderBy(order_by))
