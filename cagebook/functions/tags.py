"""Parsers for animal tags as entered in the roster, plans, parent columns and messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    btrim,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    when,
)

from cagebook.functions.reuse import built_once
from cagebook.functions.text import (
    ColumnOrName,
    as_column,
    is_full_match,
    null_if_empty,
    trim_whitespace,
)

DECIMAL_PATTERN = "[+-]?[0-9]+(?:[.][0-9]+)?"
TAG_PREFIX = "t"
PARENT_SEPARATOR = "/"


def is_decimal(text: ColumnOrName) -> Column:
    return is_full_match(text, DECIMAL_PATTERN, padded=True)


@built_once
def clean_tag(tag: ColumnOrName) -> Column:
    """Normalize a tag into the animal join key: keep numbers as written, else strip non-digits.

    ``t12`` becomes ``12``, while ``012`` and ``12.0`` stay distinct. Tags with no digits yield null.
    """
    return (
        when(is_full_match(tag, "[0-9]+"), as_column(tag))
        .when(is_decimal(tag), trim_whitespace(tag))
        .otherwise(null_if_empty(regexp_replace(tag, "[^0-9]+", "")))
    )


def add_tag_prefix(tag: ColumnOrName) -> Column:
    return concat(lit(TAG_PREFIX), tag)


@built_once
def tag_label(tag: ColumnOrName) -> Column:
    """Format a sample tube label: ``12`` becomes ``t12``; controls like ``water`` are unchanged."""
    return when(is_decimal(tag), add_tag_prefix(trim_whitespace(tag))).otherwise(
        as_column(tag)
    )


def parse_tag_number(tag_clean: ColumnOrName) -> Column:
    """Cast a normalized tag to ``bigint``, or return null unless it consists of 1 to 18 digits."""
    return when(
        is_full_match(tag_clean, "[0-9]{1,18}"), as_column(tag_clean).cast("bigint")
    )


def planned_tag(cell: ColumnOrName) -> Column:
    """Extract the tag from a breeding-plan cell by stripping the prefix letter from both ends."""
    return null_if_empty(btrim(cell, lit(TAG_PREFIX)))


def extract_parent_candidates(*cells: ColumnOrName) -> Column:
    """Split the given father or mother columns into one array of raw candidate values."""
    return split(concat_ws(PARENT_SEPARATOR, *cells), PARENT_SEPARATOR)


@built_once
def parent_tags(*cells: ColumnOrName) -> Column:
    """Return the normalized tags of all parent candidates, dropping nulls."""
    return array_compact(transform(extract_parent_candidates(*cells), clean_tag))


@built_once
def first_parent_tag(cell: ColumnOrName) -> Column:
    """Return the normalized tag of the first candidate in a father or mother column."""
    return clean_tag(substring_index(cell, PARENT_SEPARATOR, 1))


def mentioned_numbers(text: ColumnOrName) -> Column:
    """Extract the distinct digit sequences from free text."""
    return array_distinct(regexp_extract_all(text, lit("[0-9]+"), 0))


def extract_partner_tags(notes: ColumnOrName) -> Column:
    """Extract the distinct tags that follow the words "bred with" in a note."""
    return array_distinct(regexp_extract_all(notes, lit("(?i)bred with t?([0-9]+)"), 1))
