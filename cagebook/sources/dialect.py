"""Cutting delimited text into records and cells with SQL functions.

Lines end in LF or CRLF. A cell in double quotes may hold separators, line breaks and doubled
quotes; a quote anywhere else, or one that is never closed, is ordinary text.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_like,
    replace,
    size,
    split,
    transform,
    when,
)

from cagebook.functions.text import ColumnOrName

TOO_MANY_CELLS_REASON = "more cells than the header"


class Dialect:
    """A given separator or, without one, a comma if ``path`` ends in ``.csv`` and else a tab."""

    def __init__(self, sep: str | None):
        if sep is not None and (len(sep) != 1 or sep in '"\r\n'):
            raise ValueError(f"cannot separate cells by {sep!r}")

        def per_file(build: Callable[[str], str]) -> Column:
            if sep is not None:
                return lit(build(sep))
            return when(col("path").endswith(".csv"), build(",")).otherwise(build("\t"))

        self._sep = per_file(str)
        self._sep_pattern = per_file(re.escape)
        self._closed_cell_pattern = per_file(_closed_cell_pattern)
        self._record_pattern = per_file(_record_pattern)
        self._open_line_pattern = per_file(_open_line_pattern)

    def first_record(self, text: ColumnOrName) -> Column:
        return call_function("regexp_extract", text, self._record_pattern, lit(1))

    def later_records(self, text: ColumnOrName) -> Column:
        records = regexp_extract_all(text, self._record_pattern, 1)
        return F.filter(records, lambda _, index: index > 0)

    def cells(self, record: Column) -> Column:
        as_written = regexp_extract_all(
            concat(record, self._sep), self._closed_cell_pattern, 1
        )
        plain = split(record, self._sep_pattern)
        return when(record.contains('"'), transform(as_written, _unquote)).otherwise(
            plain
        )

    def ends_inside_cell(self, line: Column) -> Column:
        """Whether the first line of a record ends within the quotes of a cell."""
        return line.contains('"') & regexp_like(line, self._open_line_pattern)

    def has_more_cells(self, record: Column, width: Column | int) -> Column:
        # Most records have too few separators to be worth cutting up.
        may_have = (
            octet_length(record) - octet_length(replace(record, self._sep)) >= width
        )
        return may_have & (size(self.cells(record)) > width)


def _cell_pattern(sep: str) -> str:
    # All repeats are possessive, so a cell of any length needs neither stack nor backtracking.
    return rf'(?:"(?:[^"]++|"")*+")?+(?:[^{re.escape(sep)}\r\n]++|\r(?!\n))*+'


def _closed_cell_pattern(sep: str) -> str:
    return f"({_cell_pattern(sep)}){re.escape(sep)}"


def _record_pattern(sep: str) -> str:
    cell = _cell_pattern(sep)
    return rf'([^"\r\n]*+|{cell}(?:{re.escape(sep)}{cell})*+)(?:\r?\n|\z)'


def _open_line_pattern(sep: str) -> str:
    opened, sep = '"(?:[^"]++|"")*+', re.escape(sep)
    return rf'^(?:(?:{opened}"|(?!"))[^{sep}]*+{sep})*+{opened}\z'


def _unquote(cell: Column) -> Column:
    inner = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    is_quoted = cell.startswith('"') & cell.endswith('"') & (length(cell) > 1)
    return when(is_quoted, inner).otherwise(cell)
