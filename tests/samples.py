"""Small test datasets and builders. All rows, names and malformed values are synthetic."""

import io
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from string import ascii_uppercase
from typing import NamedTuple
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import FEED_SCHEMA, LINE_SCHEMA
from tillhouse.session import create_local_dataframe

HEADERS = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country".split(
    ","
)
REVISION_SCHEMA = f"revision_id bigint, revised_at timestamp_ntz, {LINE_SCHEMA}"
SHEET_SCHEMA = "sheet_id bigint, row_no bigint, cells array<string>"
at = datetime.fromisoformat


class Line(NamedTuple):
    """An invoice line that defaults to a valid sale."""

    invoice: str | None = "1"
    stockcode: str | None = "A1"
    description: str | None = "Mug"
    quantity: int | None = 1
    invoicedate: datetime | None = at("2024-01-10 12:00")
    price: float | None = 1.0
    customer_id: float | None = 1
    country: str | None = "France"


# Covers all four cleaning rules and all six segments.
SAMPLE_LINES = [
    Line("1001", "A1", "Mug", 10, at("2020-01-10 09:00"), 20.0, 107, "France"),
    Line("1002", "B2", "Lamp", 1, at("2020-02-01 10:00"), 5.0, 103, "Spain"),
    Line("1003", "A1", "Mug", 5, at("2020-02-29 16:00"), 20.0, 107, "Belgium"),
    Line("1004", "B2", "Lamp", 10, at("2020-03-31 08:00"), 5.0, 106, "Spain"),
    Line("1005", "10", "Mug", 4, at("2020-04-01 13:00"), 25.0, 106, "Spain"),
    Line("C1006", "A1", "Mug", 1, at("2020-04-02 10:00"), 20.0, 106, "Spain"),
    Line("1007", "A1", "Mug", 1, at("2020-04-03 10:00"), 20.0, None, "France"),
    Line("1008", "9", None, 3, at("2020-10-01 12:00"), 10.0, 104, "Italy"),
    Line("1009", "A1", "MUG", 10, at("2020-11-05 10:00"), 20.0, 101, "France"),
    Line("c1010", "B2", "Lamp", 4, at("2020-12-01 11:00"), 5.0, 105, "Italy"),
    Line("c1010", "B2", "Lamp", 4, at("2020-12-01 11:00"), 5.0, 105, "Italy"),
    Line("1011", "B2", None, 20, at("2020-12-15 10:00"), 5.0, 101, "France"),
    Line("1012", "2", "Pen", 4, at("2021-01-04 18:00"), 2.5, 102, "Spain"),
    Line("1013", "A1", "Mug", 10, at("2021-01-05 12:00"), 20.0, 101, "France"),
    Line("1014", "A1", "Mug", 0, at("2021-02-01 10:00"), 20.0, 102, "Spain"),
    Line("1015", "A1", "Mug", -2, at("2021-02-02 10:00"), 20.0, 102, "Spain"),
    Line("1016", "B2", "Lamp", 1, at("2021-02-03 10:00"), 0.0, 108, "Italy"),
]

# The two timestamps fall in the daylight saving gaps of New York and Paris, respectively.
EDGE_CASE_VALUES = {
    "invoice": [None, "", "C7", "c7", " C7", "7"],
    "stockcode": [None, "", "10", " 2", "é", "～", "🎁"],
    "description": [None, "", "  ", "mug", "two\nlines", "～", "🎁", "x" * 6000],
    "quantity": [None, 0, -1, -3, -5, 10**7],
    "invoicedate": [None, at("2023-03-12 02:30:00.000001"), at("2023-03-26 02:30")],
    "price": [None, nan, inf, -inf, 0.0, -0.0, -2.0, 0.00004, 0.00005, 1.00005, 999.0],
    "customer_id": [
        None,
        nan,
        inf,
        1e19,
        2.0**63,
        -(2.0**63),
        2.0**62,
        12.9,
        -0.5,
        -7.0,
    ],
    "country": [None, "", " Spain ", "spain", 'a,"b"\\', "two\r\nlines", "Île", "Île"],
}
EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    " 12 ",
    "12.0",
    "-0.99",
    "1.5",
    "3,50",
    "1e3",
    "NaN",
    "12\n",
    "١٢",
]
EDGE_CASE_CELLS += [
    "1" * 15,
    "1" * 16,
    "2024-02-30 10:00:00",
    "2024-02-29 24:00:00",
    "2024-2-9 10:00:00",
]
EDGE_CASE_CELLS += [
    "2024-03-31 02:30:00",
    " 2024-02-29 23:59:59 ",
    "0000-01-01 00:00:00",
]
EDGE_CASE_HEADERS = [
    None,
    "",
    " PRICE\t",
    "CustomerID",
    " customer id ",
    "Checked  By",
    "invoice",
]


def make_lines_df(spark: SparkSession, lines: Iterable[Line]) -> DataFrame:
    return create_local_dataframe(spark, lines, LINE_SCHEMA)


def make_message(message_id: int, line: Line, arrived_at: str = "2024-06-01") -> tuple:
    return (message_id, at(arrived_at), *line)


def write_rows(path: Path, rows: Iterable[tuple], schema: str) -> None:
    """Write one Parquet file without Spark to simulate an external producer."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def make_edge_case_lines(
    rng: random.Random, num_invoices: int, start: datetime, days: int
) -> list[Line]:
    """Generate skewed lines (one customer and one code hold a third) with edge cases in any field."""
    lines = []
    for invoice in range(num_invoices):
        customer = 1 if rng.random() < 1 / 3 else rng.randrange(2, 45)
        timestamp = start + timedelta(
            days=rng.randrange(days), hours=rng.choice([0, 9, 23])
        )
        for _ in range(rng.choice([1, 3, 6, 14])):
            code = 0 if rng.random() < 1 / 3 else customer % 3 * 6 + rng.randrange(8)
            description = f"Item {code + rng.choice([0, 0, code % 3])}"
            country = f"Land {customer % 4 + rng.choice([0, 0, 1])}"
            line = Line(
                str(invoice),
                str(code),
                description,
                2,
                timestamp,
                1.25 + code,
                customer,
                country,
            )
            overrides = {
                n: rng.choice(v)
                for n, v in EDGE_CASE_VALUES.items()
                if rng.random() < 0.1
            }
            lines += [line._replace(**overrides)] * rng.choice([1, 1, 1, 3])
    return lines


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write small versions of all input tables with nulls, ties, duplicates and extreme values."""
    rng = random.Random(seed)
    lines = make_edge_case_lines(rng, 110, at("2023-01-01"), 60)
    lines += make_edge_case_lines(rng, 110, at("2023-11-01"), 170)
    lines += [
        Line(invoicedate=None, customer_id=90),
        Line(None, customer_id=91, country=None),
    ]
    write_rows(folder / "invoice_lines.parquet", lines, LINE_SCHEMA)

    feed_lines = make_edge_case_lines(rng, 130, at("2024-03-01"), 130)
    arrival_dates = ["2024-05-01", "2024-06-01", "2024-07-01"]
    feed = [
        make_message(n, line, rng.choice(arrival_dates))
        for n, line in enumerate(feed_lines)
    ]
    write_rows(folder / "line_feed.parquet", feed + rng.sample(feed, 60), FEED_SCHEMA)

    revised_lines = make_edge_case_lines(rng, 130, at("2024-03-01"), 90)[::4]
    revisions = [
        make_message(rng.randrange(2), row, rng.choice(arrival_dates[:2]))
        for row in revised_lines
    ]
    write_rows(folder / "invoice_revisions.parquet", revisions, REVISION_SCHEMA)

    write_rows(
        folder / "known_products.parquet",
        [(40, "0", "Item 0"), (3, "1", "Old wording"), (17, "gone", "No longer sold")],
        "product_id bigint, stock_code string, description string",
    )
    write_rows(
        folder / "orders.parquet",
        [
            (n, n % 83 or None, line.invoicedate, line.price)
            for n, line in enumerate(lines[::5])
        ],
        "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz, o_totalprice double",
    )
    write_rows(
        folder / "workbooks.parquet",
        [
            (n, f"{n}.xlsx", at(rng.choice(arrival_dates)), b"x" * (n % 9))
            for n in range(14)
        ],
        "workbook_id bigint, file_name string, modified_at timestamp_ntz, content binary",
    )
    sheet_rows = [
        (
            sheet,
            row,
            rng.choices(
                HEADERS + EDGE_CASE_HEADERS if row == 1 else EDGE_CASE_CELLS, k=width
            ),
        )
        for sheet in range(40)
        for row in range(1 if sheet else 2, 15)
        for width in [rng.choice([0, 2, 9, 12])]
    ]
    write_rows(folder / "sheet_rows.parquet", sheet_rows, SHEET_SCHEMA)


class RawXmlCell(str):
    """Raw XML for the rest of a `<c>` element, for cell types that plain values can't express."""


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence[object]]],
    date1904: bool = False,
    shared_strings: Sequence[str] = (),
    damage: Mapping[str, str | None] | None = None,
) -> bytes:
    """Build an `.xlsx` file. `shared_strings` holds raw XML; `damage` replaces or drops parts."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def build_relationships_xml(targets: Mapping[str, str]) -> str:
        entries = (
            f'<Relationship Id="{path}" Type="{rels_namespace}/{rel_type}" Target="{path}"/>'
            for path, rel_type in targets.items()
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    # Number the parts in reverse tab order; only the workbook part defines the actual order.
    paths = {
        name: f"sheets/{len(sheets) - index}.xml" for index, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{path}"/>' for name, path in paths.items()
    )
    parts = {
        "_rels/.rels": build_relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_namespace}">'
        f'<workbookPr date1904="{date1904:d}"/><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            dict.fromkeys(paths.values(), "worksheet")
            | {"/xl/strings.xml": "sharedStrings"}
        ),
        "xl/strings.xml": f"<sst {main_xmlns}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
    }
    epoch = at("1904-01-01" if date1904 else "1899-12-30")
    for name, rows in sheets.items():
        body = "".join(
            _row_xml(row_number, row, epoch)
            for row_number, row in enumerate(rows, start=1)
        )
        parts[f"xl/{paths[name]}"] = (
            f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"
        )
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in (parts | dict(damage or {})).items():
            if text is not None:
                archive.writestr(path, text)
    return content.getvalue()


def write_sample_workbook(folder: Path) -> str:
    folder.mkdir()
    sheets = {
        "First": [HEADERS, *SAMPLE_LINES[:8]],
        "Second": [HEADERS, *SAMPLE_LINES[8:]],
    }
    (folder / "ledger.xlsx").write_bytes(make_workbook(sheets))
    return str(folder)


def _row_xml(row_number: int, values: Sequence[object], epoch: datetime) -> str:
    cells = []
    for index, value in enumerate(values):
        column_letter = ["", *ascii_uppercase][index // 26] + ascii_uppercase[
            index % 26
        ]
        if isinstance(value, datetime):
            value = round((value - epoch) / timedelta(days=1), 10)
        if isinstance(value, int | float):
            value = RawXmlCell(f"><v>{value}</v>")
        elif value is not None and not isinstance(value, RawXmlCell):
            value = RawXmlCell(
                f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
            )
        if value is not None:
            cells.append(f'<c r="{column_letter}{row_number}" {value}</c>')
    return f'<row r="{row_number}">{"".join(cells)}</row>'
