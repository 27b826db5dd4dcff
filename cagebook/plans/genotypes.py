"""Genotype reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cagebook.functions.genotypes import ACTIVE_COUNT_COLUMNS, COUNT_COLUMNS
from cagebook.functions.text import contains
from cagebook.operators import genotypes
from cagebook.operators.cages import filter_in_surplus_cages
from cagebook.operators.genotypes import with_alleles, with_counts
from cagebook.operators.ranking import get_top_n_rows
from cagebook.operators.requests import explode_by_cohort
from cagebook.operators.summaries import (
    birth_range,
    distinct_count,
    unpivot_distinct_values,
    distinct_list,
    count_where,
    summarize,
)
from cagebook.plans.inputs import read_live_animals
from cagebook.sinks.output import Output
from cagebook.sources.tables import read_table

CONDITIONAL_LINEAGE = "fCas9"


def split_genotype_counts(spark: SparkSession, source: str) -> DataFrame:
    """Parse each row's genotype into four counts and their totals, flagging invalid formats."""
    return with_counts(read_table(spark, source, "roster")).select(
        "row_id",
        *COUNT_COLUMNS,
        "hgrna_total",
        "hgrna_active",
        "hgrna_early_mid",
        "genotype_invalid",
    )


def genotype_maxima(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Return the maximum genotype counts among live animals for each lineage that has counts.

    Also writes the colony-wide maxima.
    """
    counts_df = with_counts(read_live_animals(spark, source))
    maxima_df = genotypes.compute_max_counts(counts_df, ["lineage"]).dropna(
        subset=["max_i"]
    )
    if out:
        out.report("lineage_maxima", maxima_df.sort("lineage"))
        out.report("colony_maxima", genotypes.compute_max_counts(counts_df))
    return maxima_df


def genotype_shares(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot each live animal's three active counts and compute each one's share of their sum."""
    return genotypes.compute_active_shares(
        with_counts(read_live_animals(spark, source))
    )


def genotype_histogram(
    spark: SparkSession, source: str, *, bins: int = 10
) -> DataFrame:
    """Compute the bins of a stacked histogram of active totals, weighted by each count type."""
    shares_df = genotype_shares(spark, source)
    return genotypes.compute_weighted_histogram(
        shares_df, "hgrna_active", "kind", "amount", bins
    )


def top_early_counts(
    spark: SparkSession, source: str, *, lineage: str = "PB#21", count: int = 10
) -> DataFrame:
    """Return the top ``count`` live animals in a lineage, ranked by early count."""
    counts_df = with_counts(read_live_animals(spark, source, col("lineage") == lineage))
    output_cols = ["row_id", "tag", *ACTIVE_COUNT_COLUMNS, "hgrna_active"]
    return get_top_n_rows(
        counts_df.select(*output_cols), ["-e_num", "row_id"], count
    ).select("rank_no", *output_cols)


def top_surplus_per_lineage(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    patterns: Sequence[str] = ("#3", "#7", "ins21", "-Cas9", "PBF"),
    count: int = 5,
    min_fraction: float = 1.0,
) -> DataFrame:
    """Return the top ``count`` animals in surplus cages by active count, per lineage pattern.

    A pattern matches every lineage that contains it. The output is partitioned by pattern.
    """
    live_df = read_live_animals(spark, source)
    cohorts = {pattern: contains("lineage", pattern) for pattern in patterns}
    eligible_df = filter_in_surplus_cages(
        explode_by_cohort(live_df, cohorts, "pattern"), live_df, min_fraction
    )
    top_df = get_top_n_rows(
        with_counts(eligible_df), ["-hgrna_active", "row_id"], count, within=["pattern"]
    )
    report_df = top_df.select(
        *"pattern rank_no row_id tag cage lineage hgrna_active".split()
    )
    if out:
        out.report(
            "top_surplus", report_df.sort("pattern", "rank_no"), split_by=["pattern"]
        )
    return report_df


def transgene_negative_samples(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    lineage: str = CONDITIONAL_LINEAGE,
    count: int = 10,
) -> DataFrame:
    """Select a lineage's first ``count`` transgene-negative controls from fully surplus cages."""
    live_df = read_live_animals(spark, source)
    negative_df = with_alleles(live_df).filter(
        contains("lineage", lineage) & contains("transgene", "-")
    )
    output_cols = ["row_id", "tag", "cage", "lineage", "allele", "transgene"]
    eligible_df = filter_in_surplus_cages(negative_df, live_df).select(*output_cols)
    sort_keys = ["allele", "transgene", "row_id"]
    controls_df = get_top_n_rows(eligible_df, sort_keys, count).select(
        "rank_no", *output_cols
    )
    if out:
        out.report("transgene_negative_samples", controls_df.sort("rank_no"))
    return controls_df


def genotype_summary(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    lineage: str = CONDITIONAL_LINEAGE,
) -> DataFrame:
    """Summarize a lineage's live animals by sex, status, allele and transgene.

    Also writes the distinct tags and cages in each group.
    """
    keys = ["sex", "status", "allele", "transgene"]
    lineage_df = read_live_animals(spark, source, contains("lineage", lineage))
    animals_df = with_alleles(lineage_df).fillna("-", subset=keys)
    summary_df = summarize(
        animals_df,
        keys,
        animals=count_where(),
        tags=distinct_count("tag"),
        cages=distinct_count("cage"),
        **birth_range(),
    )
    if out:
        out.report("genotype_summary", summary_df.sort(*keys))
        out.report(
            "genotype_members",
            unpivot_distinct_values(animals_df, keys, ["tag", "cage"]),
        )
    return summary_df


def genotyping_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Summarize ungenotyped animals not marked ``dispensible``, by lineage and cage."""
    needs_genotyping = col("genotype").isNull() & (col("status") != "dispensible")
    return summarize(
        read_live_animals(spark, source, needs_genotyping).fillna({"lineage": "x"}),
        ["lineage", "cage"],
        animals=count_where(),
        tags=distinct_list("tag", null_as="x"),
        names=distinct_list("name", null_as="x"),
    )
