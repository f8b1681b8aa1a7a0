"""Union and parse worksheets provided as rows of text cells (`sheet_id`, `row_no`, `cells`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    struct,
    transform,
    when,
)

from tillhouse.functions import cells
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import LINE_COLUMNS

PARSERS = {
    "quantity": cells.parse_whole_number,
    "invoicedate": cells.parse_time,
    "price": cells.parse_number,
    "customer_id": cells.parse_truncated_number,
}


def extract_sheet_headers(sheet_rows: DataFrame) -> DataFrame:
    """Return row 1 of each sheet with its normalized `names` and the standard columns' `positions`.

    Positions are zero-based, with -1 for a missing column. Duplicate names resolve to the
    leftmost occurrence.
    """
    headers = sheet_rows.filter("row_no = 1").withColumn(
        "names", transform("cells", cells.column_name)
    )
    positions = transform(
        lit(list(LINE_COLUMNS)),
        lambda name: (array_position("names", name) - 1).cast("int"),
    )
    return headers.withColumn("positions", positions)


def get_column_position(name: str) -> Column:
    """Return a standard column's index. The row must include its sheet's `positions` array."""
    return col("positions")[LINE_COLUMNS.index(name)]


def normalize_headers(sheet_rows: DataFrame) -> DataFrame:
    """Normalize each header cell and classify it as blank, duplicate, standard or extra."""
    headers = extract_sheet_headers(sheet_rows).select(
        "sheet_id", "names", posexplode("cells").alias("index", "header")
    )
    name = col("names")[col("index")]
    position = col("index") + 1
    status = (
        when(name.isNull() | (name == ""), "blank")
        .when(array_position("names", name) < position, "duplicate")
        .when(name.isin(*LINE_COLUMNS), "standard")
        .otherwise("extra")
    )
    return headers.select(
        "sheet_id",
        position.alias("position"),
        "header",
        name.alias("column_name"),
        status.alias("status"),
    )


def union_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Union the non-blank data rows of all sheets, returning the standard columns as strings."""
    data_rows = sheet_rows.filter(
        (col("row_no") > 1) & exists("cells", cells.is_filled)
    )
    rows_with_positions = lookup_join(
        data_rows,
        extract_sheet_headers(sheet_rows).select("sheet_id", "positions"),
        "sheet_id",
        "left",
    )
    raw_values = {
        name: get("cells", get_column_position(name)) for name in LINE_COLUMNS
    }
    return rows_with_positions.select(
        "sheet_id",
        "row_no",
        *(
            when(cells.is_filled(value), value).alias(name)
            for name, value in raw_values.items()
        ),
    )


def cast_sheet_rows(raw_rows: DataFrame) -> DataFrame:
    """Parse the string columns from `union_sheets` into their target types.

    Malformed values become null and their column names are listed in `bad_columns`. Affected rows
    also retain their raw strings in the `original` struct.
    """
    parsed_rows = raw_rows.withColumns(
        {"original": struct(*LINE_COLUMNS)}
        | {name: parse(col(name)) for name, parse in PARSERS.items()}
    )
    malformed_cols = (
        when(isnull(name) & isnotnull(f"original.{name}"), name) for name in PARSERS
    )
    flagged_rows = parsed_rows.withColumn(
        "bad_columns", nullif(concat_ws(",", *malformed_cols), lit(""))
    )
    return flagged_rows.withColumn(
        "original", when(isnotnull("bad_columns"), col("original"))
    )
