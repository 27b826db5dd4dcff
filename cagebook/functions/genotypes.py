"""Parsers for the three genotype notations: four counts, a mutation score, or two alleles."""

from pyspark.sql import Column
from pyspark.sql.functions import get, regexp_extract, split, substring_index, when

from cagebook.functions.reuse import built_once
from cagebook.functions.tags import is_decimal
from cagebook.functions.text import (
    PADDING_PATTERN,
    ColumnOrName,
    is_full_match,
    matches,
    trim_whitespace,
)

# Guide RNA counts in the order they are written, as in "12E, 5I, 3S, 4ina".
ACTIVE_COUNT_COLUMNS = ["e_num", "i_num", "s_num"]
COUNT_COLUMNS = [*ACTIVE_COUNT_COLUMNS, "ina_num"]

_LABEL_DELIMITER_PATTERN = "[A-Za-z0-9_],"
_COUNT_PATTERN = "[0-9]{1,9}"
_FIRST_COUNT_PATTERN = f"[^0-9]*+({_COUNT_PATTERN})(?![0-9])"


def split_genotype_counts(genotype: ColumnOrName) -> Column:
    """Split the genotype on each one-character label followed by a comma."""
    return split(genotype, _LABEL_DELIMITER_PATTERN)


@built_once
def counts_in(pieces: ColumnOrName) -> dict[str, Column]:
    """Extract the four counts by position, ignoring labels. Non-numeric tokens yield null."""
    counts = {}
    for position, name in enumerate(ACTIVE_COUNT_COLUMNS):
        token = get(pieces, position)
        counts[name] = when(
            is_full_match(token, _COUNT_PATTERN, padded=True), trim_whitespace(token)
        )
    # No comma follows the last count, so its token still includes the label and any trailing note.
    last_token = get(pieces, len(ACTIVE_COUNT_COLUMNS))
    pattern = f"^{_FIRST_COUNT_PATTERN}"
    counts["ina_num"] = when(
        matches(last_token, pattern), regexp_extract(last_token, pattern, 1)
    )
    return {name: count.cast("bigint") for name, count in counts.items()}


@built_once
def has_four_counts(genotype: ColumnOrName) -> Column:
    """Check that the genotype has four counts and no extra tokens, without splitting it."""
    active_pattern = f"(?:{PADDING_PATTERN}{_COUNT_PATTERN}{PADDING_PATTERN}{_LABEL_DELIMITER_PATTERN}){{3}}"
    return matches(
        genotype,
        f"^{active_pattern}(?!(?s:.*){_LABEL_DELIMITER_PATTERN}){_FIRST_COUNT_PATTERN}",
    )


def mutation_score(genotype: ColumnOrName) -> Column:
    """Extract the number after the first colon, as in ``score:7.5``."""
    token = get(split(genotype, ":"), 1)
    return when(is_decimal(token), trim_whitespace(token).cast("double"))


def allele(genotype: ColumnOrName) -> Column:
    """Extract the text before the first comma, e.g. ``f/f`` from ``f/f,cre+``."""
    return substring_index(genotype, ",", 1)


def transgene(genotype: ColumnOrName) -> Column:
    """Extract the text after the first comma, or null if there is no comma."""
    return get(split(genotype, ",", 2), 1)
