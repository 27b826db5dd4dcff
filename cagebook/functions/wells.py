"""Expressions for 96-well plates. Wells are numbered from 0, column-major: A01, B01, ... H12."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    sequence,
    substring_index,
    when,
)

from cagebook.functions.reuse import built_once
from cagebook.functions.text import ColumnOrName, as_column, null_if_empty

WELL_ROWS = list("ABCDEFGH")
WELL_COLUMNS = [f"{number:02}" for number in range(1, 13)]
WELLS_PER_PLATE = len(WELL_ROWS) * len(WELL_COLUMNS)
OFF_GRID = -1

# Captures the row (letters) and column (non-letters) after the first dash, as in "T885765-A01".
_WELL_PATTERN = "^[^-]*+-[^a-zA-Z]*+([a-zA-Z]++)([^a-zA-Z]+)"


def extract_plate(location: ColumnOrName) -> Column:
    return substring_index(location, "-", 1)


def extract_well_row(location: ColumnOrName) -> Column:
    return null_if_empty(regexp_extract(location, _WELL_PATTERN, 1))


def extract_well_col(location: ColumnOrName) -> Column:
    return null_if_empty(regexp_extract(location, _WELL_PATTERN, 2))


def padded_col(well_col: ColumnOrName) -> Column:
    """Zero-pad the well column to two characters without truncating longer values."""
    return when(length(well_col) < 2, lpad(well_col, 2, "0")).otherwise(
        as_column(well_col)
    )


def strip_leading_zeros(well_col: ColumnOrName) -> Column:
    return regexp_replace(well_col, "^0+", "")


def format_well_position(well_row: ColumnOrName, well_col: ColumnOrName) -> Column:
    """Format the well position without zero padding, e.g. ``A1``."""
    return concat(well_row, strip_leading_zeros(well_col))


@built_once
def well_number(well_row: ColumnOrName, well_col: ColumnOrName) -> Column:
    """Return the well number for a row and zero-padded column, or ``OFF_GRID`` if invalid."""
    row_index = array_position(lit(WELL_ROWS), as_column(well_row)) - 1
    col_index = array_position(lit(WELL_COLUMNS), as_column(well_col)) - 1
    number = when(
        (row_index >= 0) & (col_index >= 0), col_index * len(WELL_ROWS) + row_index
    )
    return number.otherwise(OFF_GRID).cast("int")


@built_once
def well_at(number: ColumnOrName) -> dict[str, Column]:
    """Return the ``well_row`` and ``well_col`` for a well number."""
    number = as_column(number).cast("int")
    return {
        "well_row": get(lit(WELL_ROWS), number % len(WELL_ROWS)),
        "well_col": get(lit(WELL_COLUMNS), (number / len(WELL_ROWS)).cast("int")),
    }


def well_numbers_from(start: Column) -> Column:
    """Return the well numbers from ``start`` through the last well of the plate."""
    return sequence(start, lit(WELLS_PER_PLATE - 1))
