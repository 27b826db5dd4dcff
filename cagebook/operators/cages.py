"""Cage contents and consolidation candidates. ``live`` is the output of ``filter_living``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from cagebook.functions.cohorts import cohort
from cagebook.functions.status import UNMARKED, is_surplus
from cagebook.functions.tags import parse_tag_number
from cagebook.functions.text import spreadsheet_text
from cagebook.operators.cleaning import (
    get_cage_aggregates,
    with_cage_stats,
    with_reorg_alert,
    with_surplus_fraction,
)
from cagebook.operators.joins import skew_join, union_by_name, with_group_totals
from cagebook.operators.summaries import (
    DistinctValues,
    max_value,
    distinct_list,
    count_where,
    summarize,
)

# Statuses that get their own column in the crosstab, keyed by column name.
CROSSTAB_STATUSES = {
    "unmarked": UNMARKED,
    "dispensible": "dispensible",
    "disp": "disp",
    "breeder": "breeder",
    "hold": "hold",
    "experimental": "experimental",
    "requested_euthanasia": "requested euthanasia",
}


def get_list_aggregates(*names: str) -> dict[str, DistinctValues]:
    """Return the named distinct-value list aggregates used in cage reports."""
    columns = {
        "sexes": "sex",
        "statuses": "status",
        "tags": "tag",
        "colors": "color",
        "ears": spreadsheet_text("ear"),
        "lineages": "lineage",
        "birth_dates": "birth_date",
    }
    return {name: distinct_list(columns[name]) for name in names}


def compute_cage_stats(live: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per cage with its size, surplus count and surplus fraction."""
    aggregates = [agg.alias(name) for name, agg in get_cage_aggregates().items()]
    return with_surplus_fraction(live.groupBy(*within, "cage").agg(*aggregates))


def adjust_cage_stats(
    cage_stats: DataFrame, leaving: DataFrame, arriving: DataFrame
) -> DataFrame:
    """Update cage stats by subtracting the ``leaving`` stats and adding the ``arriving`` stats."""
    count_columns = list(get_cage_aggregates())
    deltas = union_by_name(
        arriving, leaving.withColumns({name: -col(name) for name in count_columns})
    )
    return with_surplus_fraction(
        union_by_name(cage_stats, deltas)
        .groupBy("cage")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def occupancy(animals: DataFrame, cage_limit: int) -> DataFrame:
    """Roll up animal, surplus and cage counts by ``room`` and lineage, by room, and colony-wide."""
    levels = expr(
        "stack(3, 'lineage', room, lineage, 'room', room, '*', 'colony', '*', '*')"
    ).alias("level", "room", "lineage")
    keys = ["level", "room", "lineage"]
    stats = compute_cage_stats(animals, ["room", "lineage"]).select(
        levels, "cage", *get_cage_aggregates()
    )
    empty_colony = (
        animals.sparkSession.range(1).selectExpr("'colony'", "'*'", "'*'").toDF(*keys)
    )
    grouped = union_by_name(stats, empty_colony).fillna(0).groupBy(keys)
    totals = grouped.agg(
        F.sum("cage_size").alias("animals"),
        F.sum("disp_count").alias("surplus"),
        count_distinct("cage").alias("cages"),
    )
    return with_reorg_alert(totals, cage_limit)


def count_by_cage_and_sex(animals: DataFrame) -> DataFrame:
    """Count animals by cage and sex, and add per-cage and per-sex totals."""
    # Aggregate first, so each window partition has one row per sex rather than per animal.
    counts = (
        animals.groupBy("cage", "sex")
        .agg(count("*").alias("animals"))
        .withColumn("cage_animals", F.sum("animals").over(Window.partitionBy("cage")))
    )
    return with_group_totals(
        counts,
        ["sex"],
        spread_by=xxhash64("cage"),
        sex_animals=F.sum("animals"),
        sex_cages=count("*"),
    )


def filter_in_surplus_cages(
    animals: DataFrame, live: DataFrame, min_fraction: float = 1.0
) -> DataFrame:
    """Keep ``animals`` whose cage has a surplus fraction of at least ``min_fraction`` in ``live``."""
    surplus_cages = compute_cage_stats(live).filter(
        col("disp_fraction") >= min_fraction
    )
    return skew_join(animals, surplus_cages.select("cage"), ["cage"], "semi")


def describe_cages(
    live: DataFrame, list_columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return each cage's stats and the distinct-value lists named in ``list_columns``."""
    keys = [*within, "cage"]
    counts = {
        "cage_size": count_where(),
        "disp_count": count_where(is_surplus("status")),
    }
    cages = summarize(
        live, keys, mostly_small=True, **counts, **get_list_aggregates(*list_columns)
    )
    return with_surplus_fraction(cages).select(
        *keys, "cage_size", "disp_count", "disp_fraction", *list_columns
    )


def all_cages(live: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Describe every cage with its stats and all list columns."""
    list_columns = [
        "sexes",
        "statuses",
        "tags",
        "colors",
        "ears",
        "lineages",
        "birth_dates",
    ]
    return describe_cages(live, list_columns, within)


def females_to_consolidate(live: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Summarize the females in partly surplus cages by cage and status."""
    is_partly_surplus = (col("disp_count") > 0) & (col("disp_count") < col("cage_size"))
    return summarize(
        with_cage_stats(live, within).filter((col("sex") == "F") & is_partly_surplus),
        [*within, "cage", "status"],
        group_size=count_where(),
        cage_size=max_value("cage_size"),
        disp_fraction=max_value("disp_fraction"),
        **get_list_aggregates("tags", "colors", "ears", "lineages"),
    )


def culling_groups(live: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """List the distinct tags and lineages for each cage and status."""
    return summarize(
        live, [*within, "cage", "status"], **get_list_aggregates("tags", "lineages")
    )


def summarize_breeder_cages(live: DataFrame) -> DataFrame:
    """Summarize each cage's marked breeders, with the surplus fraction of the whole cage."""
    return summarize(
        with_cage_stats(live).filter(cohort("breeder")),
        ["cage"],
        disp_fraction=max_value("disp_fraction"),
        **get_list_aggregates("sexes", "tags", "colors", "ears", "lineages"),
    )


def crosstab_statuses(
    live: DataFrame, statuses: Mapping[str, str] = CROSSTAB_STATUSES
) -> DataFrame:
    """Count animals by cage and status. Unlisted statuses go in ``other``; zero counts are null."""
    status = col("status")
    conditions = {name: status == value for name, value in statuses.items()}
    conditions["other"] = ~status.isin(list(statuses.values()))
    return live.groupBy("cage").agg(
        *(
            F.sum(when(condition, 1)).alias(name)
            for name, condition in conditions.items()
        )
    )


def filter_singly_housed(animals: DataFrame, live: DataFrame) -> DataFrame:
    """Keep ``animals`` whose cage has exactly one occupant in ``live``."""
    single_cages = live.groupBy("cage").count().filter(col("count") == 1)
    return skew_join(animals, single_cages.select("cage"), ["cage"], "semi")


def check_consecutive_tags(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check whether each group's tag numbers increase by exactly one in ``row_id`` order.

    Avoids sorting by counting links, where a link is a tag number k that appears on an earlier row
    than k + 1. A group of n rows is consecutive if and only if it has n - 1 distinct links. Links
    are found by emitting each row under both its own number and the previous one, then aggregating.
    """
    number = col("number")
    endpoints = array(
        struct(number.alias("link"), lit(True).alias("is_lower")),
        struct((number - 1).alias("link"), lit(False).alias("is_lower")),
    )
    lower_row_id = F.min(when(col("is_lower"), col("row_id")))
    upper_row_id = F.min(when(~col("is_lower"), col("row_id")))
    links = (
        df.select(*keys, "row_id", parse_tag_number("tag_clean").alias("number"))
        .select(*keys, "row_id", inline(endpoints))
        .groupBy(*keys, "link")
        .agg(
            count_if("is_lower").alias("animals"),
            (lower_row_id < upper_row_id).alias("holds"),
        )
    )
    return links.groupBy(*keys).agg(
        F.sum("animals").alias("animals"),
        (count_if("holds") == F.sum("animals") - 1).alias("consecutive"),
    )
