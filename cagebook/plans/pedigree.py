"""Pedigree analysis jobs over the combined live roster and archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cagebook.functions.cohorts import cohort
from cagebook.functions.dates import is_age_between
from cagebook.functions.status import UNMARKED, is_surplus
from cagebook.functions.text import contains, matches
from cagebook.operators import breeding, inheritance, matings, pedigree
from cagebook.operators.cleaning import with_plate_positions
from cagebook.operators.kinship import (
    PAIR_COLUMNS,
    build_sire_dam_pedigree,
    with_kinship,
)
from cagebook.operators.pedigree import build_pedigree
from cagebook.plans.inputs import read_all_animals, read_all_records, read_live_animals
from cagebook.sinks.output import Output
from cagebook.sinks.plan_files import write_plan_files
from cagebook.sources.plan_files import FIRST_CHOICE_TIER
from cagebook.sources.tables import read_table


def pedigree_generations(spark: SparkSession, source: str) -> DataFrame:
    """Compute each animal's generation from the founders; null if its ancestry has a cycle."""
    return pedigree.compute_generations(build_pedigree(read_all_records(spark, source)))


def breeder_ancestry(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Return the ancestor count, founder count and pedigree depth of each current breeder.

    Also writes ``breeder_ancestors``: every breeder-ancestor pair with its shortest path length.
    """
    is_breeder = (col("origin") == "live") & cohort("breeder")
    records = pedigree.select_pedigree_records(
        read_all_records(spark, source), is_breeder, "is_breeder"
    )
    animals, edges = build_pedigree(records, is_breeder=col("is_breeder"))
    ancestor_pairs = pedigree.find_ancestor_pairs(animals.filter("is_breeder"), edges)
    summary = pedigree.summarize_ancestry(ancestor_pairs, edges)
    if out:
        out.table("breeder_ancestors", ancestor_pairs.filter(col("steps") > 0))
        out.report("breeder_ancestry", summary)
    return summary


def prolapse_descendants(
    spark: SparkSession, source: str, *, noted: str = "prolapse"
) -> DataFrame:
    """Return animals whose notes match ``noted``, plus all their descendants, for monitoring."""
    is_affected = matches("notes", noted, ignore_case=True)
    animals, edges = build_pedigree(
        read_all_records(spark, source), is_affected=is_affected
    )
    return pedigree.find_descendants(animals.filter("is_affected"), edges)


def family_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find the pedigree's connected components (families). Mating across them is an outcross."""
    return pedigree.families(build_pedigree(read_all_records(spark, source)))


def check_inheritance(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    lineage: str = "fCas9",
) -> DataFrame:
    """Compute genotype probabilities for the conditional lineages and flag impossible results.

    Writes the animals whose genotype conflicts with their parents', and their wells, for retesting.
    """
    offspring = read_all_animals(spark, source).filter(contains("lineage", lineage))
    checked = inheritance.check_offspring_genotypes(
        offspring, read_all_records(spark, source)
    )
    if out:
        conflicts = checked.filter(
            col("verdict").isin(inheritance.CONFLICT_TYPES)
        ).sort("row_id")
        report_columns = "row_id tag cage plate_id position genotype verdict".split()
        out.report(
            "inheritance_conflicts",
            with_plate_positions(conflicts).select(report_columns),
        )
    return checked.select("row_id", "copies", "p0", "p1", "p2", "verdict")


def mating_kinship(spark: SparkSession, source: str) -> DataFrame:
    """Compute each planned pair's kinship, which equals its offspring's inbreeding coefficient."""
    planned_pairs = breeding.get_planned_pairs(
        read_table(spark, source, "breeding_plans")
    )
    pairs = planned_pairs.select(*PAIR_COLUMNS).dropna().distinct()
    return with_kinship(pairs, build_sire_dam_pedigree(read_all_records(spark, source)))


def propose_matings(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    on_date: date = date(2021, 12, 15),
    weeks: tuple[float, float] = (8, 40),
    max_kinship: float = 0.25,
    first_choice_share: float = 0.5,
) -> DataFrame:
    """Propose new pairs and trios per lineage, as first choices (tier 1) and reserves (tier 2).

    Candidates are of breeding age on ``on_date``, unmarked or surplus, and not already a first
    choice in any plan. Animals with the best counts are paired together. If a pair's kinship
    reaches ``max_kinship`` (full siblings by default), the next-ranked males are tried for that
    female, and a mating that still reaches the threshold becomes a reserve.
    Writes a report, and plan files under ``yymmdd-proposed_plans``, which ``breeder_list`` reads.
    """
    is_available = (col("status") == UNMARKED) | is_surplus("status")
    candidates = read_live_animals(
        spark, source, is_available & is_age_between("birth_date", on_date, weeks)
    )
    plans = read_table(spark, source, "breeding_plans")
    proposals = matings.propose_ranked_matings(
        breeding.filter_unplanned(candidates, plans, FIRST_CHOICE_TIER),
        build_sire_dam_pedigree(read_all_records(spark, source)),
        max_kinship,
        first_choice_share,
    )
    if out:
        out.report("proposed_matings", proposals.sort("tier", "lineage", "mating_no"))
        with out.publishing(spark, out.dated("proposed_plans")) as output_dir:
            write_plan_files(proposals, output_dir, on_date)
    return proposals
