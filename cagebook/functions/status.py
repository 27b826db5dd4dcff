"""Expressions for the ``dod`` column, which holds either a death date or a free-text status."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower

from cagebook.functions.dates import parse_date
from cagebook.functions.reuse import built_once
from cagebook.functions.text import (
    ColumnOrName,
    as_column,
    contains,
    matches,
    starts_with,
    trim_whitespace,
)

UNMARKED = "-"

# The colony's status terms for dead (frozen sperm, found dead, missing), surplus, transferred and
# breeding animals. The dots are wildcards: "mia?" counts as dead and a bare "mia" does not.
DEAD_PATTERN = "sperm|f.d.|mia."
CONFIRMED_DEAD_PATTERN = "sperm|f.d."
SURPLUS_MARKER = "disp"
TRANSFER_MARKER = "transfer"
BREEDER_MARKER = "breeder"
BREEDING_PATTERN = "tier1_confirmed|breed"


@built_once
def status_of(dod: ColumnOrName) -> Column:
    """Return the trimmed, lowercased value, or ``-`` if it is null."""
    return coalesce(lower(trim_whitespace(dod)), lit(UNMARKED))


@built_once
def is_dead(dod: ColumnOrName, dead_pattern: str = DEAD_PATTERN) -> Column:
    """Check whether the value is a death date or a status matching ``dead_pattern``."""
    has_death_date = parse_date(dod).isNotNull()
    return as_column(dod).isNotNull() & (
        has_death_date | matches(status_of(dod), dead_pattern)
    )


def is_surplus(status: ColumnOrName) -> Column:
    return starts_with(status, SURPLUS_MARKER)


def is_transferred(status: ColumnOrName) -> Column:
    return contains(status, TRANSFER_MARKER)


def is_breeding(status: ColumnOrName) -> Column:
    return matches(status, BREEDING_PATTERN)
