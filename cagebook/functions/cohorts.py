"""Named cohort predicates that can be combined into filters."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower

from cagebook.functions.dates import is_age_between
from cagebook.functions.reuse import built_once
from cagebook.functions.status import BREEDER_MARKER, is_breeding
from cagebook.functions.text import contains

MIN_BIRTH_DATE_CUTOFF = date(2020, 4, 1)
MAX_BIRTH_DATE_CUTOFF = date(2020, 10, 20)


def is_born_after(cutoff_date: date) -> Column:
    return coalesce(col("birth_date") > cutoff_date, lit(False))


def is_born_before(cutoff_date: date) -> Column:
    return coalesce(col("birth_date") < cutoff_date, lit(False))


def is_male() -> Column:
    return lower("sex").eqNullSafe("m")


def is_female() -> Column:
    return lower("sex").eqNullSafe("f")


def is_ungenotyped(lineage: str) -> Column:
    """Match animals with no genotype whose lineage contains the given substring."""
    return contains("lineage", lineage) & col("genotype").isNull()


def is_in_age_cohort(
    on_date: date, weeks: tuple[float, float], lineage: str = "", sex: str = ""
) -> Column:
    """Match animals by age on a date and by lineage and sex substrings. Nulls never match."""
    in_age_range = is_age_between("birth_date", on_date, weeks)
    return contains("lineage", lineage) & contains("sex", sex) & in_age_range


# Each cohort's predicate on the lineage, sex, birth_date and status columns.
COHORTS = {
    "experimental": lambda: contains("lineage", "Cas9 x"),
    "pb": lambda: contains("lineage", "PB#"),
    "ins": lambda: contains("lineage", "ins"),
    "fcas9": lambda: contains("lineage", "fCas9"),
    "hcd2": lambda: cohort("fcas9") & contains("lineage", "hCD2"),
    "syn": lambda: cohort("fcas9") & contains(lower("lineage"), "syn"),
    "female": is_female,
    "male": is_male,
    "not_ancient": lambda: is_born_after(MIN_BIRTH_DATE_CUTOFF),
    "not_new": lambda: is_born_before(MAX_BIRTH_DATE_CUTOFF),
    "breeder": lambda: col("status").eqNullSafe(BREEDER_MARKER),
    "euth_requested": lambda: col("status").eqNullSafe("requested euthanasia"),
    "found_dead": lambda: contains("status", "fd"),
    "working": lambda: ~cohort("euth_requested") & ~cohort("found_dead"),
    "tier1": lambda: is_breeding("status"),
    "held_female": lambda: col("sex").eqNullSafe("F") & contains("status", "hold"),
    "in_experiment": lambda: (
        contains("status", "experimental", "~breeder") | contains("lineage", "Exp")
    ),
    "allocated": lambda: contains(
        "status", "confirmed", "xcas9", "transferred", "tier1", "breeder-may20"
    ),
    "tier1_lines": lambda: contains("status", "pbf", "pb3")
    & contains("status", "tier1"),
    "unavailable": lambda: contains("status", "fd", "breeder-may", "experimental"),
}


@built_once
def cohort(name: str) -> Column:
    """Return a named cohort's predicate. It is never null, so it combines safely with ``& | ~``."""
    if name not in COHORTS:
        raise ValueError(f"unknown cohort {name!r}; choose from {', '.join(COHORTS)}")
    return COHORTS[name]()
