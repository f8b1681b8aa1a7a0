"""Spreadsheet cell parsers. Each parser returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    lower,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

# Accepted number and timestamp formats for text cells.
NUMBER_PATTERN = r"\A-?[0-9]{1,15}(\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A-?[0-9]{1,15}(\.0+)?\z"
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
TRIM_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"

# Serial date constants for Excel's 1900 date system: its epoch, the nonexistent 29 February 1900,
# the epoch of the 1904 system, and the first day of the year 10000.
SERIAL_EPOCH = "1899-12-30"
SERIAL_LEAP_DAY = 60
SERIAL_1904_OFFSET = 1462
SERIAL_UPPER_BOUND = 2_958_466
SECONDS_PER_DAY = 86_400


def column_name(header: Column) -> Column:
    """Trim and lowercase a header and replace spaces with underscores. Camel case isn't split."""
    return translate(lower(regexp_replace(header, TRIM_PATTERN, "")), " ", "_")


def is_filled(cell: Column) -> Column:
    """Check that the cell is non-null and contains something other than spaces."""
    return cell.isNotNull() & (trim(cell) != "")


def parse_number(cell: Column) -> Column:
    """Parse plain decimal notation as a double."""
    return _text_if_matches(cell, NUMBER_PATTERN).cast("double")


def parse_whole_number(cell: Column) -> Column:
    """Parse an integer value ('12' or '12.0') as a bigint."""
    return substring_index(_text_if_matches(cell, INTEGER_PATTERN), ".", 1).cast(
        "bigint"
    )


def parse_truncated_number(cell: Column) -> Column:
    """Truncate a number toward zero. Operates on the string so '0.99...9' cannot round up."""
    return substring_index(_text_if_matches(cell, NUMBER_PATTERN), ".", 1).cast(
        "bigint"
    )


def parse_time(cell: Column) -> Column:
    """Parse `YYYY-MM-DD HH:MM:SS` as a `timestamp_ntz`, returning null for invalid dates."""
    return _text_if_matches(cell, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def serial_to_timestamp(serial: Column, uses_1904_epoch: Column) -> Column:
    """Convert an Excel serial date to a `timestamp_ntz`, rounded to the nearest second."""
    epoch_offset = (
        when(uses_1904_epoch, SERIAL_1904_OFFSET)
        .when(serial < SERIAL_LEAP_DAY, 1)
        .otherwise(0)
    ) * SECONDS_PER_DAY
    seconds = serial * SECONDS_PER_DAY + 0.5 + epoch_offset
    in_range = (serial >= 0) & (seconds < SERIAL_UPPER_BOUND * SECONDS_PER_DAY)
    elapsed = floor(when(in_range, seconds)) * expr("INTERVAL 1 SECOND")
    return lit(SERIAL_EPOCH).cast("timestamp_ntz") + elapsed


def _text_if_matches(cell: Column, pattern: str) -> Column:
    text = trim(cell)
    return when(text.rlike(pattern), text)
