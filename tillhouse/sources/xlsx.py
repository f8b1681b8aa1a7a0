"""Parse `.xlsx` files into rows of cell strings inside a Spark task.

Only the file format is handled here. Headers, column types and dates are left to Spark.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa

# Cell type codes. A row's `kinds` string has one character per cell.
NUMBER, TEXT, ISO_TIME, EMPTY = "n", "t", "d", " "

ROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "sheet_no": pa.int32(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "kinds": pa.string(),
        "sheet_name": pa.string(),
        "from_1904": pa.bool_(),
        "error": pa.string(),
    }
)
ROWS_PER_BATCH = 10_000
CHUNK_BYTES = 32 * 1024
MAX_COLUMN_LETTERS = 3
# Escape sequence for characters that XML cannot represent, e.g. `_x000D_` for a carriage return.
ESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")

# Errors raised by the zip, XML and number parsers for corrupt, encrypted or non-XLSX files.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class FileSplit(NamedTuple):
    """One of `count` splits of a file, covering every `count`-th chunk of rows from `index`."""

    index: int = 0
    count: int = 1


def unpack_batches(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse `mapInArrow` batches of `file`, `content`, `share` and `shares` into `ROW_SCHEMA`."""
    rows = (
        row
        for batch in files
        for entry in batch.to_pylist()
        for row in parse_workbook(
            entry["file"], entry["content"], FileSplit(entry["share"], entry["shares"])
        )
    )
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, ROW_SCHEMA)


def parse_workbook(file_name: str, content: bytes, split: FileSplit) -> Iterator[dict]:
    """Yield the non-empty rows of one split. The first split also yields row 1 of every sheet.

    If the file is corrupt, the last record (sheet 0, row 1) carries the `error` and invalidates
    the whole file.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            from_1904, strings, sheets = _open_workbook(archive)
            for sheet_no, (name, part) in enumerate(sheets, start=1):
                sheet = {"file": file_name, "sheet_no": sheet_no}
                header = {"row_no": 1, "cells": []}
                for row in _parse_sheet_rows(
                    _iter_elements(archive, part, "row", split), strings
                ):
                    if row["row_no"] == 1:
                        header = row
                    else:
                        yield sheet | row
                if split.index == 0:
                    yield sheet | header | {"sheet_name": name, "from_1904": from_1904}
    except CORRUPT_FILE_ERRORS as error:
        yield {"file": file_name, "sheet_no": 0, "row_no": 1, "error": repr(error)}


def _open_workbook(
    archive: zipfile.ZipFile,
) -> tuple[bool, list[str], list[tuple[str, str]]]:
    """Return the 1904 date flag, shared strings, and each sheet's name and part in tab order."""
    main_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(main_part))
    rels = _read_relationships(archive, main_part)
    from_1904 = any(
        settings.get("date1904") in ("1", "true")
        for settings in workbook.iterfind("{*}workbookPr")
    )
    strings_part = dict(rels.values()).get("sharedStrings")
    items = (
        _iter_elements(archive, strings_part, "si", FileSplit()) if strings_part else ()
    )
    strings = [_extract_text(item) for item in items]
    sheets = []
    for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
        attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
        _, part = rels[attributes["id"]]
        sheets.append((attributes["name"], part))
    if not sheets:
        raise ValueError("the file holds no sheet")
    return from_1904, strings, sheets


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of `part`, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in rels
    }


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str, split: FileSplit
) -> Iterator[ElementTree.Element | None]:
    """Stream the sibling `tag` elements assigned to `split`, freeing each after use.

    The XML is chunked at element boundaries, and chunks assigned to other splits are not parsed.
    Every split needs the first chunk for its opening tags; splits that do not own that chunk
    yield None for each of its elements.
    """
    parser = ElementTree.XMLPullParser()
    tag_suffix = "}" + tag
    boundary_pattern = re.compile(rb".*</(\w+:)?%b>" % tag.encode(), re.DOTALL)

    def parse_chunk(
        chunk: bytes, is_owned: bool
    ) -> Iterator[ElementTree.Element | None]:
        parser.feed(chunk)
        for _, element in parser.read_events():
            if element.tag.endswith(tag_suffix):
                yield element if is_owned else None
                element.clear()

    buffer, chunk_index = b"", 0
    with archive.open(part) as stream:
        while block := stream.read(CHUNK_BYTES):
            if match := boundary_pattern.match(block):
                is_owned = chunk_index % split.count == split.index
                if is_owned or chunk_index == 0:
                    yield from parse_chunk(buffer + match[0], is_owned)
                buffer, chunk_index = block[match.end() :], chunk_index + 1
            else:
                buffer += block
    yield from parse_chunk(buffer, split.index == 0)
    parser.close()


def _parse_sheet_rows(
    rows: Iterable[ElementTree.Element | None], strings: list[str]
) -> Iterator[dict]:
    for position, row in enumerate(rows, start=1):
        if row is None:
            continue
        row_no = int(row.get("r", position))
        namespace = row.tag.removesuffix("row")
        populated, column = {}, 0
        for cell in row.findall(f"{namespace}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            kind, text = _parse_cell(cell, namespace, strings)
            if text:
                populated[column] = kind, text
        if populated:
            columns = range(1, max(populated) + 1)
            kinds, cells = zip(
                *(populated.get(column, (EMPTY, None)) for column in columns)
            )
            yield {"row_no": row_no, "cells": cells, "kinds": "".join(kinds)}


def _parse_column_number(address: str) -> int:
    """Return the column number of a cell address: 1 for 'A7', 28 for 'AB7', or 0 if empty."""
    letters, number = address.rstrip("0123456789"), 0
    if len(letters) > MAX_COLUMN_LETTERS:
        raise ValueError(f"no such cell: {address}")
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    return number


def _parse_cell(
    cell: ElementTree.Element, namespace: str, strings: list[str]
) -> tuple[str, str]:
    """Return a cell's type code and text. Formulas use their cached value; errors are empty."""
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        return TEXT, "".join(map(_extract_text, cell.findall(f"{namespace}is")))
    if not raw_value or cell_type == "e":
        return EMPTY, ""
    if cell_type == "s":
        return TEXT, strings[int(raw_value)]
    if cell_type == "n":
        return _normalize_number(raw_value)
    if cell_type == "b":
        return TEXT, "TRUE" if raw_value in ("1", "true") else "FALSE"
    return ISO_TIME if cell_type == "d" else TEXT, _unescape(raw_value)


def _normalize_number(raw_value: str) -> tuple[str, str]:
    """Return a numeric cell's type code and shortest form, with no decimal part for integers."""
    if raw_value.isdigit():
        return NUMBER, raw_value
    try:
        number = float(raw_value)
    except ValueError:
        return TEXT, raw_value
    return NUMBER, str(int(number)) if number.is_integer() else repr(number)


def _extract_text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, excluding any trailing phonetic hints."""
    namespace = item.tag[: item.tag.index("}") + 1]
    runs = [item, *item.findall(f"{namespace}r")]
    return _unescape("".join(run.findtext(f"{namespace}t", "") for run in runs))


def _unescape(text: str) -> str:
    """Decode `_xHHHH_` escapes. They are UTF-16 code units, so two may form a surrogate pair."""
    if "_x" not in text:
        return text
    code_units = ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
