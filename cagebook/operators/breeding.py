"""Transform breeding plans and reconcile them with the roster."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    get,
    lit,
    min_by,
    stack,
    when,
)

from cagebook.functions.cohorts import is_female, is_male
from cagebook.functions.status import is_breeding
from cagebook.functions.tags import extract_partner_tags, planned_tag
from cagebook.functions.text import contains
from cagebook.operators.cleaning import explode_parent_tags
from cagebook.operators.joins import semi_join, anti_join, skew_join, union_by_name
from cagebook.parallel import run_concurrently
from cagebook.schemas import ROLES
from cagebook.sinks.scratch import materialize
from cagebook.sources.plan_files import (
    TIER_PATH_MARKERS,
    plan_date,
    plan_lineage,
    extract_plan_tiers,
)


def explode_plan_slots(matings: DataFrame) -> DataFrame:
    """Unpivot each mating into three rows of ``role`` and ``tag``. Empty slots get a null tag."""
    id_cols = [name for name in matings.columns if name not in ROLES]
    return matings.unpivot(id_cols, ROLES, "role", "tag").withColumn(
        "tag", planned_tag("tag")
    )


def get_filled_slots(matings: DataFrame) -> DataFrame:
    """Return the slots that have a tag. Empty slots must never match untagged animals."""
    return explode_plan_slots(matings).dropna(subset=["tag"])


def get_planned_pairs(plans: DataFrame) -> DataFrame:
    """Pair each mating's ``male`` with each distinct ``female``. Empty slots are null."""
    females = array_distinct(array(planned_tag("female1"), planned_tag("female2")))
    return plans.select(
        "row_id", planned_tag("male").alias("male"), explode(females).alias("female")
    )


def with_plan_details(slots: DataFrame, path_col: str = "path") -> DataFrame:
    """Add the lineage, date and tier parsed from the plan's file path."""
    return slots.withColumns(
        {
            "plan_lineage": plan_lineage(path_col),
            "plan_date": plan_date(path_col),
            "tier": get(extract_plan_tiers(path_col), 0),
        }
    )


def get_tags_by_tier(plans: DataFrame) -> DataFrame:
    tiers = explode(extract_plan_tiers("source_file")).alias("tier")
    return (
        get_filled_slots(plans.select(tiers, *ROLES)).select("tier", "tag").distinct()
    )


def _get_planned_tags(plans: DataFrame, tier: int | None) -> DataFrame:
    selected_plans = (
        plans
        if tier is None
        else plans.filter(contains("source_file", TIER_PATH_MARKERS[tier]))
    )
    return get_filled_slots(selected_plans).select(col("tag").alias("tag_clean"))


def planned(animals: DataFrame, plans: DataFrame, tier: int | None = None) -> DataFrame:
    """Return the animals listed in any plan, optionally restricted to plans of one tier."""
    return semi_join(animals, _get_planned_tags(plans, tier))


def filter_unplanned(
    animals: DataFrame, plans: DataFrame, tier: int | None = None
) -> DataFrame:
    """Return the animals not selected by ``planned``, including untagged ones."""
    return anti_join(animals, _get_planned_tags(plans, tier))


def find_missing_tags(slots: DataFrame, live_animals: DataFrame) -> DataFrame:
    """Return the distinct tags of filled slots that match no live animal."""
    return anti_join(
        slots.select("tag").distinct(),
        live_animals.select(col("tag_clean").alias("tag")),
    )


def audit_slots(slots: DataFrame, live_animals: DataFrame) -> DataFrame:
    """Join filled slots to live rows by tag. Unmatched slots appear once, ``in_roster`` false."""
    roster_cols = ["row_id", "cage", "sex", "lineage", "status"]
    inputs = slots, live_animals.select(col("tag_clean").alias("tag"), *roster_cols)
    slots, roster = run_concurrently(
        live_animals.sparkSession, (partial(materialize, df) for df in inputs)
    )
    # Union an inner and an anti join: a left join cannot split a tag skewed on the roster side.
    audited = union_by_name(
        skew_join(slots, roster, ["tag"]), anti_join(slots, roster.select("tag"))
    )
    return audited.withColumn("in_roster", col("row_id").isNotNull())


def check_status_consistency(
    slots: DataFrame, live_animals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Check whether all breeders in each group share a status. Missing counts as a status."""
    tag_statuses = live_animals.select(
        col("tag_clean").alias("tag"), "status"
    ).distinct()
    joined = skew_join(
        slots.select(*group_cols, "tag").distinct(), tag_statuses, ["tag"], "left"
    )
    missing_count = count_if(col("status").isNull())
    status_count = count_distinct("status") + (missing_count > 0).cast("int")
    return joined.groupBy(*group_cols).agg(
        count_distinct("tag").alias("tags"),
        missing_count.alias("missing"),
        status_count.alias("statuses"),
        (status_count == 1).alias("all_same"),
        when(status_count == 1, F.min("status")).alias("only_status"),
    )


def get_eligibility_by_tag(live_animals: DataFrame) -> DataFrame:
    """For each tag, flag whether any of its rows is male, female or marked for breeding."""
    return live_animals.groupBy(col("tag_clean").alias("tag")).agg(
        bool_or(is_male()).alias("is_male"),
        bool_or(is_female()).alias("is_female"),
        bool_or(is_breeding("status")).alias("is_marked"),
    )


def find_slot_alerts(slots: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Return filled slots whose animal is missing, of the wrong sex or not marked for breeding."""
    sex_matches_role = when(col("role") == "male", col("is_male")).otherwise(
        col("is_female")
    )
    alert = (
        when(col("is_marked").isNull(), "missing")
        .when(~sex_matches_role, "wrong_sex")
        .when(~col("is_marked"), "unmarked")
    )
    joined = skew_join(slots, eligibility, ["tag"], "left")
    return joined.select(*slots.columns, alert.alias("alert")).dropna(subset=["alert"])


def compute_mating_outcomes(plans: DataFrame, records: DataFrame) -> DataFrame:
    """Compute distinct ``pups`` and ``litters`` counts and the ``first_birth`` for each mating.

    Offspring are aggregated once per pair. A trio starts from the counts of the pair with more pups
    and adds only what is unique to the other, so a high-volume pair's offspring are not replicated
    for every plan.
    """
    pair_cols = ["male", "female"]
    item_cols = ["is_pup", "item"]
    pups = records.select(
        "father",
        "mother",
        "tag_clean",
        col("birth_date").cast("string").alias("litter"),
    )
    births = explode_parent_tags(
        explode_parent_tags(pups, "male", "father"), "female", "mother"
    )
    pup_and_litter = stack(lit(2), lit(True), "tag_clean", lit(False), "litter")
    items = materialize(
        births.select(*pair_cols, pup_and_litter.alias(*item_cols)).distinct()
    ).dropna()
    agg_exprs = [
        count_if("is_pup").alias("pups"),
        count_if(~col("is_pup")).alias("litters"),
        F.min(when(~col("is_pup"), col("item").try_cast("date"))).alias("first_birth"),
    ]

    pair_counts = skew_join(
        get_planned_pairs(plans),
        items.groupBy(*pair_cols).agg(*agg_exprs),
        pair_cols,
        "left",
    ).fillna(0, subset=["pups", "litters"])
    # A mating has at most two pairs, so the window partitions stay small.
    rank_window = Window.partitionBy("row_id").orderBy(
        desc("pups"), asc_nulls_last("female")
    )
    ranked = pair_counts.withColumn("main_female", first("female").over(rank_window))
    is_main_pair = col("female").eqNullSafe(col("main_female"))

    secondary_items = skew_join(ranked.filter(~is_main_pair), items, pair_cols).select(
        "row_id", "male", col("main_female").alias("female"), *item_cols
    )
    extra_counts = (
        skew_join(secondary_items, items, pair_cols + item_cols, "anti")
        .groupBy("row_id")
        .agg(*agg_exprs)
    )
    return (
        union_by_name(ranked.filter(is_main_pair), extra_counts)
        .groupBy("row_id")
        .agg(
            F.sum("pups").alias("pups"),
            F.sum("litters").alias("litters"),
            F.min("first_birth").alias("first_birth"),
        )
    )


def find_partners_in_notes(animals: DataFrame) -> DataFrame:
    """Return each partner mentioned in the notes, with its first row and whether cages match."""
    partners = animals.groupBy(col("tag_clean").alias("partner_tag")).agg(
        F.min("row_id").alias("partner_row_id"),
        min_by("cage", "row_id").alias("partner_cage"),
    )
    mentions = animals.select(
        "row_id", "cage", explode(extract_partner_tags("notes")).alias("partner_tag")
    )
    same_cage = coalesce(col("cage") == col("partner_cage"), lit(False))
    return skew_join(mentions, partners, ["partner_tag"], "left").select(
        "row_id", "partner_tag", "partner_row_id", same_cage.alias("same_cage")
    )
