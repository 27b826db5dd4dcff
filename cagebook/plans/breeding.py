"""Jobs that parse breeding plans, validate them against the roster, and select new breeders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cagebook.functions.cohorts import MIN_BIRTH_DATE_CUTOFF, cohort, is_born_after
from cagebook.functions.genotypes import ACTIVE_COUNT_COLUMNS, mutation_score
from cagebook.functions.text import contains
from cagebook.operators import breeding, cages
from cagebook.operators.cleaning import (
    explode_parent_tags,
    select_preset,
    with_cage_stats,
)
from cagebook.operators.genotypes import with_counts
from cagebook.operators.joins import semi_join
from cagebook.operators.ranking import build_ranked_listing
from cagebook.operators.summaries import max_value, distinct_list, summarize
from cagebook.plans.inputs import read_all_animals, read_all_records, read_live_animals
from cagebook.sinks.output import Output
from cagebook.sources.files import PLAN_FILES
from cagebook.sources.plan_files import FIRST_CHOICE_TIER, parse_plan_files
from cagebook.sources.tables import read_table


def _read_breeding_plans(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "breeding_plans")


def breeder_list(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    plan_date: date | None = None,
) -> DataFrame:
    """Return one row per mating slot in the plan files, with its plan's lineage, date and tier.

    A plan may be a folder of files or a single file. Writes the result to the ``breeder_list``
    table, and files that are not valid plans to ``rejected_plans``.
    """
    matings_df, rejected_df = parse_plan_files(
        PLAN_FILES.read(spark, source), plan_date
    )
    slots_df = breeding.with_plan_details(breeding.explode_plan_slots(matings_df))
    if out:
        out.table("rejected_plans", rejected_df)
        slots_df = out.table("breeder_list", slots_df)
    return slots_df


def audit_breeding_files(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    plan_folder: str | None = None,
    plan_date: date | None = None,
) -> DataFrame:
    """Match each animal in the plan files to its live roster rows, flagging those with no match.

    Plans are read from ``plan_folder`` if given, otherwise from ``source``. Writes the outputs of
    ``breeder_list``, the audit table, the missing tags, and a report of whether all breeders for
    each plan date have the same status.
    """
    slots_df = breeder_list(spark, plan_folder or source, out, plan_date=plan_date)
    slots_df = slots_df.dropna(subset=["tag"])
    live_df = read_live_animals(spark, source)
    audit_df = breeding.audit_slots(slots_df, live_df).select(
        *"path mating_no role row_id tag plan_lineage plan_date".split(),
        *"cage sex lineage status in_roster".split(),
    )
    if out:
        audit_df = out.table("breeding_audit", audit_df)
        consistency_df = breeding.check_status_consistency(
            slots_df, live_df, ["plan_date"]
        )
        out.report("marking_by_plan_date", consistency_df.sort("plan_date"))
        missing_df = audit_df.filter(~col("in_roster")).select("tag").distinct()
        out.report("missing_planned_tags", missing_df.sort("tag"))
    return audit_df


def breeder_tiers(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct tags planned as first choices (tier 1) and as reserves (tier 2)."""
    return breeding.get_tags_by_tier(_read_breeding_plans(spark, source))


def empty_plan_slots(spark: SparkSession, source: str) -> DataFrame:
    """Return the mating slots with no animal assigned, such as in a trio with only one female."""
    slots_df = breeding.explode_plan_slots(_read_breeding_plans(spark, source))
    return slots_df.filter(col("tag").isNull()).select("row_id", "source_file", "role")


def planned_breeders(
    spark: SparkSession, source: str, *, tier: int = FIRST_CHOICE_TIER
) -> DataFrame:
    """Return the roster rows of the live animals planned in the given tier."""
    planned_df = breeding.planned(
        read_live_animals(spark, source), _read_breeding_plans(spark, source), tier
    )
    return select_preset(planned_df, "standard", "status")


def missing_breeders(spark: SparkSession, source: str) -> DataFrame:
    """Return the planned tags that match no live animal."""
    slots_df = breeding.get_filled_slots(_read_breeding_plans(spark, source))
    return breeding.find_missing_tags(slots_df, read_live_animals(spark, source))


def breeder_marking_check(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    mark: str = "pbfbreeder_tier1",
) -> DataFrame:
    """Check whether all breeders in each plan file are alive and have the same status.

    Also writes a per-cage report of the planned animals whose status contains ``mark``.
    """
    plans_df = _read_breeding_plans(spark, source)
    live_df = read_live_animals(spark, source)
    consistency_df = breeding.check_status_consistency(
        breeding.get_filled_slots(plans_df), live_df, ["source_file"]
    )
    if out:
        out.report("breeder_marking", consistency_df.sort("source_file"))
        marked_df = breeding.planned(live_df.filter(contains("status", mark)), plans_df)
        aggregates = {
            "tags": distinct_list("tag_clean"),
            "lineages": distinct_list("lineage"),
        }
        out.report(
            "marked_breeders", summarize(marked_df, ["cage"], **aggregates).sort("cage")
        )
    return consistency_df


def first_choice_cages(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the main lines' marked first-choice breeders by cage, with identifying details."""
    return summarize(
        with_cage_stats(read_live_animals(spark, source)).filter(cohort("tier1_lines")),
        ["cage"],
        cage_size=max_value("cage_size"),
        **cages.get_list_aggregates("tags", "ears", "colors", "lineages", "sexes"),
    )


def rank_breeder_candidates(
    spark: SparkSession, source: str, *, born_after: date = MIN_BIRTH_DATE_CUTOFF
) -> DataFrame:
    """Rank young males that are not yet first-choice breeders by ``hgrna_early_mid``, descending."""
    is_candidate = (
        cohort("pb") & cohort("male") & ~cohort("tier1") & is_born_after(born_after)
    )
    males_df = read_live_animals(spark, source, is_candidate)
    return build_ranked_listing(
        with_counts(
            breeding.filter_unplanned(
                males_df, _read_breeding_plans(spark, source), FIRST_CHOICE_TIER
            )
        ),
        "tag cage lineage birth_date status hgrna_early_mid hgrna_active".split(),
        ["-hgrna_early_mid"],
    )


def unallocated_males(spark: SparkSession, source: str) -> DataFrame:
    """Rank males whose status shows no allocation by ``hgrna_active``, descending."""
    is_unallocated = (
        cohort("pb") & cohort("male") & ~cohort("euth_requested") & ~cohort("allocated")
    )
    return build_ranked_listing(
        with_counts(read_live_animals(spark, source, is_unallocated)),
        [
            "tag",
            "cage",
            "lineage",
            "status",
            *ACTIVE_COUNT_COLUMNS,
            "hgrna_total",
            "hgrna_active",
        ],
        ["-hgrna_active"],
    )


def unplanned_males(spark: SparkSession, source: str) -> DataFrame:
    """Rank available, unplanned non-females for sample collection, lowest active counts first."""
    is_available = (
        cohort("pb")
        & ~cohort("female")
        & ~cohort("euth_requested")
        & ~cohort("unavailable")
    )
    unplanned_df = breeding.filter_unplanned(
        read_live_animals(spark, source, is_available),
        _read_breeding_plans(spark, source),
    )
    columns = ["tag", "cage", "sex", "lineage", *ACTIVE_COUNT_COLUMNS]
    return build_ranked_listing(
        with_counts(unplanned_df), columns, ACTIVE_COUNT_COLUMNS
    )


def rank_by_mutation_score(
    spark: SparkSession, source: str, *, born_after: date = MIN_BIRTH_DATE_CUTOFF
) -> DataFrame:
    """Rank young non-breeders from the experimental crosses by mutation score, descending."""
    is_candidate = cohort("experimental") & ~cohort("tier1") & is_born_after(born_after)
    crosses_df = read_live_animals(spark, source, is_candidate)
    unplanned_df = breeding.filter_unplanned(
        crosses_df, _read_breeding_plans(spark, source), FIRST_CHOICE_TIER
    )
    return build_ranked_listing(
        unplanned_df.withColumn("mutation_score", mutation_score("genotype")),
        ["tag", "cage", "sex", "genotype", "status", "mutation_score"],
        ["-mutation_score"],
    )


def parents_of_lineage(
    spark: SparkSession, source: str, *, lineage: str = "fCas9"
) -> DataFrame:
    """Return the roster rows of the parents of a lineage's animals, for assessing the offspring."""
    animals_df = read_all_animals(spark, source)
    offspring_df = animals_df.filter(contains("lineage", lineage))
    parent_tags_df = explode_parent_tags(
        offspring_df, "tag_clean", "father", "mother"
    ).select("tag_clean")
    return semi_join(animals_df, parent_tags_df).select(
        *"row_id tag cage sex genotype lineage plate".split()
    )


def breeding_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Return each planned mating's pups, litters and first birth, using records from both tabs."""
    return breeding.compute_mating_outcomes(
        _read_breeding_plans(spark, source), read_all_records(spark, source)
    )


def note_partners(spark: SparkSession, source: str) -> DataFrame:
    """Extract breeding partners from each animal's notes and join them to their roster rows."""
    return breeding.find_partners_in_notes(read_all_animals(spark, source))
