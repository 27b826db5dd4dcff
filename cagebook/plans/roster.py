"""Roster cleaning and validation jobs."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cagebook.functions.lineages import LINEAGE_RULES, canonical_lineage
from cagebook.functions.status import DEAD_PATTERN
from cagebook.functions.tags import tag_label
from cagebook.operators import cleaning, quality
from cagebook.operators.cleaning import (
    CAGE_STAT_COLUMNS,
    REORG_CAGE_THRESHOLD,
    ROOM_CODES,
    CleaningConfig,
    is_unparseable,
)
from cagebook.operators.summaries import (
    count_non_null_by_group,
    count_rows_by_group,
    index_distinct_values,
)
from cagebook.plans.inputs import read_all_animals, both_tabs, read_live_animals
from cagebook.schemas import ROSTER_COLUMNS
from cagebook.sinks.output import Output
from cagebook.sinks.scratch import materialize
from cagebook.sources.tables import read_table

log = logging.getLogger(__name__)

CLEANED_CELLS = [
    "tag",
    "tag_clean",
    "cage",
    "ear",
    "sex",
    "lineage",
    "status",
    "birth_date",
]


def report_counts(out: Output, name: str, stage_counts: DataFrame) -> None:
    """Write and log per-stage counts, with a warning if the final stage has too many cages."""
    counts = materialize(stage_counts)
    out.report(name, counts)
    stages = counts.collect()
    for stage in stages:
        log.info("%s: %d animals in %d cages", stage.stage, stage.animals, stage.cages)
    if stages[-1].needs_reorg:
        log.warning(
            "the colony has %d cages and should be reorganised", stages[-1].cages
        )


def clean_roster(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    drop_dead: bool = False,
    drop_transfers: bool = True,
    drop_headers: bool = False,
    dead_pattern: str = DEAD_PATTERN,
    rooms: Sequence[str] = ROOM_CODES,
    cage_limit: int = REORG_CAGE_THRESHOLD,
) -> DataFrame:
    """Fill nulls, parse columns, add cage statistics and drop transferred animals from the roster.

    Uncaged animals share a placeholder cage, and transferred ones still count toward their cage.
    Writes the ``clean_roster`` table with all columns, and the counts before and after each filter.
    """
    roster = read_table(spark, source, "roster")
    config = CleaningConfig(
        drop_dead=drop_dead, drop_transfers=drop_transfers, drop_headers=drop_headers
    )
    config = replace(
        config, dead_pattern=dead_pattern, rooms=rooms, cage_limit=cage_limit
    )
    cleaned = cleaning.clean(roster, config)
    if out:
        report_counts(
            out, "clean_roster_counts", cleaning.count_cleaning_stages(roster, config)
        )
        cleaned = out.table("clean_roster", cleaned)
    return cleaned.select(
        "row_id",
        *CLEANED_CELLS,
        "death_date",
        "plate_id",
        "position",
        *CAGE_STAT_COLUMNS,
    )


def live_roster(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    dead_pattern: str = DEAD_PATTERN,
    cage_limit: int = REORG_CAGE_THRESHOLD,
) -> DataFrame:
    """Build the working roster: live, caged animals with their cage's size and surplus fraction.

    Writes the ``live_roster`` table and the counts before and after dropping dead animals. Logs a
    warning if the colony has reached the cage limit.
    """
    roster = read_table(spark, source, "roster")
    config = replace(
        cleaning.WORKING_ROSTER_CONFIG, dead_pattern=dead_pattern, cage_limit=cage_limit
    )
    live = cleaning.clean(roster, config)
    if out:
        report_counts(
            out, "live_roster_counts", cleaning.count_cleaning_stages(roster, config)
        )
        live = out.table("live_roster", live)
    return live.select(
        "row_id", *CLEANED_CELLS, "plate_id", "position", *CAGE_STAT_COLUMNS
    )


def colony_stats(
    spark: SparkSession,
    source: str,
    *,
    dead_pattern: str = DEAD_PATTERN,
    rooms: Sequence[str] = ROOM_CODES,
    cage_limit: int = REORG_CAGE_THRESHOLD,
) -> DataFrame:
    """Count animals and cages per stage (loaded, alive, on site, facility) with a size alert."""
    overrides = {"dead_pattern": dead_pattern, "rooms": rooms, "cage_limit": cage_limit}
    config = replace(cleaning.ALL_FILTERS_CONFIG, **overrides)
    return cleaning.count_cleaning_stages(read_table(spark, source, "roster"), config)


def normalize_tags(spark: SparkSession, source: str) -> DataFrame:
    """Derive each row's join key and tube label from its tag, flagging tags with no number."""
    return read_all_animals(spark, source).select(
        "row_id",
        "tag",
        "tag_clean",
        is_unparseable("tag", "tag_clean").alias("tag_invalid"),
        tag_label("tag").alias("tag_label"),
    )


def parse_roster_dates(spark: SparkSession, source: str) -> DataFrame:
    """Parse each row's birth date, death date and status, flagging unparseable birth dates."""
    dob_invalid = is_unparseable("dob", "birth_date").alias("dob_invalid")
    return read_all_animals(spark, source).select(
        "row_id", "birth_date", dob_invalid, "death_date", "status"
    )


def parse_plate_positions(spark: SparkSession, source: str) -> DataFrame:
    """Parse each row's sample location into plate and well, flagging locations without a well."""
    plate_invalid = is_unparseable("plate", "well_row").alias("plate_invalid")
    return cleaning.with_plate_positions(read_table(spark, source, "roster")).select(
        "row_id", "plate_id", "well_row", "well_col", "position", plate_invalid
    )


def roster_with_archive(spark: SparkSession, source: str) -> DataFrame:
    """Union the raw live roster and archive for historical queries."""
    return both_tabs(spark, source)


def lineage_spellings(
    spark: SparkSession,
    source: str,
    *,
    lineage_rules: Mapping[str, str] = LINEAGE_RULES,
    dead_pattern: str = DEAD_PATTERN,
) -> DataFrame:
    """Map live animals' lineage spellings to canonical names, numbered by first occurrence."""
    live = read_live_animals(spark, source, dead_pattern=dead_pattern)
    canonical = canonical_lineage("lineage", lineage_rules).alias("canonical")
    spellings = index_distinct_values(live, "lineage", "spelling_no")
    return spellings.select("spelling_no", "lineage", canonical, "animals")


def similar_lineages(
    spark: SparkSession, source: str, *, min_ratio: int = 10
) -> DataFrame:
    """Suggest corrections for lineage spellings within edit distance 1 of a far more common one."""
    return quality.suggest_spellings(
        read_table(spark, source, "roster"), "lineage", min_ratio
    )


def column_fill_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the non-null values in each column for live animals, grouped by lineage."""
    columns = [column for column in ROSTER_COLUMNS if column not in ("cage", "lineage")]
    return count_non_null_by_group(
        read_live_animals(spark, source), ["lineage"], columns
    )


def validate_roster(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Return every validation failure per roster row, such as a duplicate tag or unknown parent.

    Writes invalid rows to ``roster_quarantine``, valid rows to ``roster_sound``, and a report of
    row counts per problem.
    """
    roster = read_table(spark, source, "roster")
    problems = quality.find_problems(
        roster, read_table(spark, source, "roster_archive")
    )
    if out:
        problems = materialize(problems)
        checked = quality.with_problems(roster, problems)
        out.table("roster_quarantine", checked.filter(col("problems").isNotNull()))
        out.table(
            "roster_sound", checked.filter(col("problems").isNull()).drop("problems")
        )
        out.report(
            "roster_problems",
            count_rows_by_group(problems, ["problem"], "lines").sort("problem"),
        )
    return problems
