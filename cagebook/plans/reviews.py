"""Colony-wide review jobs: room occupancy and cull planning."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cagebook.functions.lineages import LINEAGE_RULES, canonical_lineage
from cagebook.functions.status import DEAD_PATTERN, is_dead
from cagebook.functions.text import all_null
from cagebook.operators import cages, census, cleaning, culling
from cagebook.operators.cleaning import FILL_DEFAULTS, REORG_CAGE_THRESHOLD, ROOM_CODES
from cagebook.operators.joins import skew_join
from cagebook.operators.ranking import sort_by_keys
from cagebook.operators.summaries import unpivot_distinct_values, count_rows_by_group
from cagebook.plans.cages import build_daily_reports
from cagebook.plans.census import write_pivoted_counts
from cagebook.plans.inputs import read_all_animals, read_live_animals, tag_requests
from cagebook.plans.roster import report_counts
from cagebook.plans.stock import YOUNG_AFTER, status_totals, select_young_stock
from cagebook.schemas import ROSTER_COLUMNS
from cagebook.sinks.output import Output
from cagebook.sinks.scratch import materialize
from cagebook.sources.tables import read_table

# Settings for the periodic review, which treats more statuses as dead and covers one more room.
REVIEW_DEAD_PATTERN = f"{DEAD_PATTERN}|euthan|fd"
REVIEW_ROOMS = (*ROOM_CODES, "AA")
REVIEW_RULES = {
    "pb3": "1763PB#3",
    "pb21": "PB#21",
    "pb7": "1763PB#7",
    "pbf": "1853PBF#1",
}


def custom_review(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    dead_pattern: str = DEAD_PATTERN,
    rooms: Sequence[str] = ROOM_CODES,
    lineage_rules: Mapping[str, str] = LINEAGE_RULES,
    cage_limit: int = REORG_CAGE_THRESHOLD,
    stock_sex: str = "F",
    stock_lineage: str = "",
    born_after: date = YOUNG_AFTER,
) -> DataFrame:
    """Count live animals and cages by room and lineage, using colony-specific settings.

    Writes the occupancy report, the counts after each filter, the three daily reports, the
    quarterly census, the mapping from lineage spellings to canonical names, the young stock of one
    sex, and the animals in each status.
    """
    roster = read_all_animals(spark, source).withColumn(
        "room", cleaning.extract_room("cage", rooms)
    )
    filters = {
        "alive": ~is_dead("dod", dead_pattern),
        "in_a_room": col("room").isNotNull(),
    }
    live = (
        roster.filter(filters["in_a_room"] & filters["alive"])
        .withColumn("spelling", coalesce("lineage", lit(FILL_DEFAULTS["lineage"])))
        .withColumn("lineage", canonical_lineage("spelling", lineage_rules))
    )
    if not out:
        return cages.occupancy(live, cage_limit)

    stages = {"loaded": ~all_null(ROSTER_COLUMNS)} | filters
    counts = cleaning.count_after_filters(roster, stages, cage_limit=cage_limit)
    report_counts(out, "review_counts", counts)
    live = materialize(live.drop("notes"))
    census_keys = ["lineage", "sex"]
    build_daily_reports(live, out)
    births = census.count_births(live, census_keys, "quarter_end")
    write_pivoted_counts(out, "quarterly_census", births, census_keys, "quarter_end")
    occupancy = cages.occupancy(live, cage_limit)
    reports = {
        "occupancy": occupancy.sort("room", "lineage"),
        "lineage_spellings": count_rows_by_group(live, ["spelling", "lineage"]).sort(
            "spelling"
        ),
        "available_stock": select_young_stock(
            live, stock_sex, born_after, stock_lineage
        ).sort("lineage"),
        "status_totals": status_totals(live).sort("status"),
        "status_members": unpivot_distinct_values(live, ["status"], ["tag", "lineage"]),
    }
    for name, df in reports.items():
        out.report(name, df)
    return occupancy


def colony_review(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Run the periodic review: ``custom_review`` with room AA, counting euthanized as dead."""
    return custom_review(
        spark,
        source,
        out,
        dead_pattern=REVIEW_DEAD_PATTERN,
        rooms=REVIEW_ROOMS,
        lineage_rules=REVIEW_RULES,
    )


def cull_plan(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    cage_limit: int = REORG_CAGE_THRESHOLD,
) -> DataFrame:
    """Prioritize cages to close or merge, sparing surplus animals listed in a plan or request.

    Writes the plan, the animals to cull in priority order, the spared animals with the reason, and
    the counts before and after. Logs a warning if the colony would still have too many cages.
    """
    required_columns = "row_id cage tag tag_clean sex lineage status".split()
    live = read_live_animals(spark, source).select(required_columns)
    plans = read_table(spark, source, "breeding_plans")
    animals = culling.with_cull_flags(live, plans, tag_requests(spark, source))
    if not out:
        return culling.plan_cage_actions(animals)

    animals = materialize(animals)
    report_columns = ["cage", "row_id", "tag", "lineage"]
    plan = culling.plan_cage_actions(animals)
    out.report("cull_plan", sort_by_keys(plan, "priority", "cage"))
    to_cull = skew_join(animals.filter("culled").select(report_columns), plan, ["cage"])
    to_cull = to_cull.select("priority", "action", *report_columns)
    out.report("animals_to_cull", sort_by_keys(to_cull, "priority", "cage", "row_id"))
    spared = animals.filter("spared").select(*report_columns, "planned", "requested")
    out.report("spared_animals", spared.sort("cage", "row_id"))
    stages = {"before": lit(True), "after": ~col("culled")}
    report_counts(
        out,
        "cull_counts",
        cleaning.count_after_filters(animals, stages, cage_limit=cage_limit),
    )
    return plan
