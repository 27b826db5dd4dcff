"""String trimming and matching. The predicates never return null, so they can be negated safely."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, concat, lit, nullif

ColumnOrName = Column | str

# Every character with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PADDING_PATTERN = r"\p{IsWhite_Space}*+"


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def matches(
    text: ColumnOrName,
    pattern: str,
    *,
    ignore_case: bool = False,
    on_null: bool = False,
) -> Column:
    """Check whether a Java regex matches anywhere in the text. Null input yields ``on_null``.

    A dot matches any character except a line feed. ``ignore_case`` only affects ASCII letters.
    """
    column = as_column(text)
    is_match = column.rlike(("(?di)" if ignore_case else "(?d)") + pattern)
    return column.isNull() | is_match if on_null else column.isNotNull() & is_match


def is_full_match(text: ColumnOrName, pattern: str, *, padded: bool = False) -> Column:
    """Check whether the entire text matches. ``padded`` allows surrounding whitespace."""
    padding = PADDING_PATTERN if padded else ""
    return matches(text, rf"^{padding}(?:{pattern}){padding}\z")


def contains(text: ColumnOrName, *substrings: str) -> Column:
    """Check whether the text contains any of the literal substrings."""
    column = as_column(text)
    return column.isNotNull() & any_of(
        column.contains(substring) for substring in substrings
    )


def starts_with(text: ColumnOrName, *prefixes: str) -> Column:
    """Check whether the text starts with any of the literal prefixes."""
    column = as_column(text)
    return column.isNotNull() & any_of(column.startswith(prefix) for prefix in prefixes)


def ends_with(text: ColumnOrName, *suffixes: str) -> Column:
    """Check whether the text ends with any of the literal suffixes."""
    column = as_column(text)
    return column.isNotNull() & any_of(column.endswith(suffix) for suffix in suffixes)


def all_null(columns: Iterable[ColumnOrName]) -> Column:
    """Check whether all the given columns are null."""
    return all_of(as_column(column).isNull() for column in columns)


def spreadsheet_text(text: ColumnOrName) -> Column:
    """Prefix the text with an apostrophe so that spreadsheets do not convert ``1-2`` to a date."""
    return concat(lit("'"), text)
