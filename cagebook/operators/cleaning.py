"""Clean raw roster rows, parse their cells and add cage stats."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cagebook.functions import wells
from cagebook.functions.dates import parse_date
from cagebook.functions.status import (
    DEAD_PATTERN,
    is_dead,
    is_surplus,
    is_transferred,
    status_of,
)
from cagebook.functions.tags import clean_tag, parent_tags
from cagebook.functions.text import all_of, all_null, matches, spreadsheet_text
from cagebook.operators.joins import union_by_name, with_group_totals
from cagebook.schemas import COLUMN_PRESETS, ROSTER_COLUMNS

# Colony defaults: null placeholders, room codes, and the cage count that calls for culling.
FILL_DEFAULTS = {"sex": "temp", "cage": "not included yet", "lineage": "NA"}
ROOM_CODES = ("NRB", "HAT", "HOP")
REORG_CAGE_THRESHOLD = 200

CAGE_STAT_COLUMNS = ["disp_count", "cage_size", "disp_fraction"]


@dataclass(frozen=True)
class CleaningConfig:
    """Options for ``clean``. ``drop_headers`` keeps only cages with a facility room code."""

    fill_defaults: bool = True
    drop_dead: bool = False
    drop_transfers: bool = True
    drop_headers: bool = False
    dead_pattern: str = DEAD_PATTERN
    rooms: Sequence[str] = ROOM_CODES
    cage_limit: int = REORG_CAGE_THRESHOLD

    def filters_before_counting(self) -> dict[str, Column]:
        """Return the filters applied before cage stats are computed, keyed by stage name."""
        filters = {"loaded": ~all_null(ROSTER_COLUMNS)}
        if self.drop_dead:
            filters["alive"] = ~is_dead("dod", self.dead_pattern)
        return filters

    def filters_after_counting(self) -> dict[str, Column]:
        """Return the filters applied after cage stats. Transferred animals still count in a cage."""
        filters = {}
        if self.drop_transfers:
            filters["on_site"] = ~is_transferred(status_of("dod"))
        if self.drop_headers:
            filters["facility"] = extract_room("cage", self.rooms).isNotNull()
        return filters


WORKING_ROSTER_CONFIG = CleaningConfig(
    fill_defaults=False, drop_dead=True, drop_transfers=False
)
ALL_FILTERS_CONFIG = CleaningConfig(
    drop_dead=True, drop_transfers=True, drop_headers=True
)


def extract_room(cage_col: str, rooms: Sequence[str] = ROOM_CODES) -> Column:
    """Return the first code in ``rooms`` that the cage name contains, ignoring case."""
    room_matches = (
        when(matches(cage_col, re.escape(room), ignore_case=True), room)
        for room in rooms
    )
    return coalesce(*room_matches, lit(None).cast("string"))


def is_unparseable(raw_col: str, parsed_col: str) -> Column:
    """Return whether the raw value is non-null but failed to parse."""
    return col(raw_col).isNotNull() & col(parsed_col).isNull()


def with_parsed_cells(roster: DataFrame) -> DataFrame:
    """Add ``tag_clean``, ``status``, ``birth_date`` and ``death_date``."""
    return roster.withColumns(
        {
            "tag_clean": clean_tag("tag"),
            "status": status_of("dod"),
            "birth_date": parse_date("dob"),
            "death_date": parse_date("dod"),
        }
    )


def with_plate_positions(roster: DataFrame) -> DataFrame:
    """Split ``plate`` into ``plate_id``, ``well_row``, ``well_col`` and ``position``."""
    return roster.withColumns(
        {
            "plate_id": wells.extract_plate("plate"),
            "well_row": wells.extract_well_row("plate"),
            "well_col": wells.extract_well_col("plate"),
        }
    ).withColumn("position", wells.format_well_position("well_row", "well_col"))


def is_living(dead_pattern: str = DEAD_PATTERN) -> Column:
    """Return whether a row is an animal that has a cage and is not recorded as dead."""
    return col("cage").isNotNull() & ~is_dead("dod", dead_pattern)


def filter_living(
    roster: DataFrame, condition: Column | None = None, dead_pattern: str = DEAD_PATTERN
) -> DataFrame:
    """Return the parsed rows of living, caged animals, which are the input to most reports.

    The optional ``condition`` is evaluated first, so the rows it rejects skip the status check.
    """
    is_alive = is_living(dead_pattern)
    return with_parsed_cells(roster).filter(
        is_alive if condition is None else condition & is_alive
    )


def explode_parent_tags(df: DataFrame, output_col: str, *parent_cols: str) -> DataFrame:
    """Explode father or mother columns to one row per cleaned tag, stored in ``output_col``."""
    return df.withColumn(output_col, explode(parent_tags(*parent_cols)))


def get_cage_aggregates() -> dict[str, Column]:
    """Return the per-cage aggregates used to compute the surplus fraction."""
    return {"disp_count": count_if(is_surplus("status")), "cage_size": count("*")}


def with_surplus_fraction(df: DataFrame) -> DataFrame:
    return df.withColumn("disp_fraction", try_divide("disp_count", "cage_size"))


def with_cage_stats(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add or overwrite the cage size, surplus count and surplus fraction on each caged row.

    ``within`` lists the columns that identify independent rosters, such as the source file.
    """
    return with_surplus_fraction(
        with_group_totals(df, [*within, "cage"], **get_cage_aggregates())
    )


def clean(
    roster: DataFrame,
    config: CleaningConfig = CleaningConfig(),
    within: Sequence[str] = (),
) -> DataFrame:
    """Filter rows, fill nulls, parse cells, escape ear marks for spreadsheets and add cage stats."""
    filters = config.filters_before_counting()
    if not config.fill_defaults:
        # Blank rows are dropped with all other uncaged rows, so only the cage column needs checking.
        filters["loaded"] = col("cage").isNotNull()
    filtered = roster.filter(all_of(filters.values()))
    filled = filtered.fillna(FILL_DEFAULTS) if config.fill_defaults else filtered
    # Parse after the join to avoid shuffling both the raw and the parsed values.
    return (
        with_cage_stats(filled.withColumn("status", status_of("dod")), within)
        .filter(all_of(config.filters_after_counting().values()))
        .transform(with_parsed_cells)
        .transform(with_plate_positions)
        .withColumn("ear", spreadsheet_text("ear"))
    )


def count_cleaning_stages(
    roster: DataFrame, config: CleaningConfig, within: Sequence[str] = ()
) -> DataFrame:
    """Run ``count_after_filters`` with the filters of a cleaning config."""
    filters = config.filters_before_counting() | config.filters_after_counting()
    return count_after_filters(roster, filters, within, config.cage_limit)


def count_after_filters(
    roster: DataFrame,
    filters: Mapping[str, Column],
    within: Sequence[str] = (),
    cage_limit: int = REORG_CAGE_THRESHOLD,
) -> DataFrame:
    """Count the ``animals`` and ``cages`` left after each successive filter, in a single pass.

    Rows with a null cage count as one cage. Every stage gets an output row, even if it is empty.
    """
    flags = roster.select(
        *within, "cage", *(condition.alias(name) for name, condition in filters.items())
    )
    cumulative_filters = accumulate(map(col, filters), and_)
    per_cage = flags.groupBy(*within, "cage").agg(
        *(
            count_if(condition).alias(stage)
            for stage, condition in zip(filters, cumulative_filters)
        )
    )
    stage_counts = [
        struct(
            lit(stage).alias("stage"),
            coalesce(F.sum(stage), lit(0)).alias("animals"),
            count_if(col(stage) > 0).alias("cages"),
        )
        for stage in filters
    ]
    totals = per_cage.groupBy(*within).agg(array(*stage_counts).alias("stages"))
    return with_reorg_alert(totals.select(*within, inline("stages")), cage_limit)


def with_reorg_alert(
    counts: DataFrame, cage_limit: int = REORG_CAGE_THRESHOLD
) -> DataFrame:
    return counts.withColumn("needs_reorg", col("cages") >= cage_limit)


def union_with_archive(roster: DataFrame, archive: DataFrame) -> DataFrame:
    """Union the roster and the archive by column name, marking each row with its ``origin``."""
    return union_by_name(
        roster.select(lit("live").alias("origin"), "*"),
        archive.select(lit("archive").alias("origin"), "*"),
    )


def select_preset(df: DataFrame, preset: str, *extra_cols: str) -> DataFrame:
    """Select ``row_id``, the columns of the named preset, and any extra columns."""
    return df.select("row_id", *COLUMN_PRESETS[preset], *extra_cols)
