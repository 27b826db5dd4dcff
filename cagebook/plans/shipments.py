"""Select and report on animals for shipment to other sites."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cagebook.functions.cohorts import is_in_age_cohort
from cagebook.functions.status import CONFIRMED_DEAD_PATTERN, is_dead
from cagebook.functions.text import any_of, contains, ends_with
from cagebook.operators import cages
from cagebook.operators.genotypes import with_counts
from cagebook.operators.ranking import add_row_numbers, sort_by_keys
from cagebook.operators.requests import explode_by_cohort, with_requested_flag
from cagebook.operators.summaries import (
    birth_range,
    distinct_count,
    count_non_null,
    first_non_null,
    unpivot_distinct_values,
    last_non_null,
    count_where,
    summarize,
)
from cagebook.plans.inputs import read_all_animals, read_live_animals, tag_requests
from cagebook.sinks.output import Output

# Minimum and maximum age, in weeks.
WeekRange = tuple[float, float]

SHIPPING_DAY = date(2019, 9, 16)
SECOND_SITE = "site-b"


def _age_cohorts_by_sex(
    on_date: date, lineage: str, male: WeekRange, female: WeekRange
) -> dict[str, Column]:
    return {
        "male": is_in_age_cohort(on_date, male, lineage, "M"),
        "female": is_in_age_cohort(on_date, female, lineage, "F"),
    }


def shipment_by_age(
    spark: SparkSession,
    source: str,
    *,
    on_date: date = SHIPPING_DAY,
    lineage: str = "PB#",
    male_weeks: WeekRange = (8, 13),
    female_weeks: WeekRange = (6.5, 9),
) -> DataFrame:
    """Return the male and female age cohorts on a date, each ranked by lineage and genotype."""
    cohorts = _age_cohorts_by_sex(on_date, lineage, male_weeks, female_weeks)
    output_columns = "tag cage ear sex color genotype birth_date lineage".split()
    members_df = explode_by_cohort(read_all_animals(spark, source), cohorts).select(
        "cohort", "row_id", *output_columns
    )
    ranked_df = add_row_numbers(
        members_df, ["lineage", "genotype", "row_id"], within=["cohort"]
    )
    return ranked_df.select("cohort", "row_id", "rank_no", *output_columns)


def shipment_candidates(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    site: str = SECOND_SITE,
    lineages: Sequence[str] = ("fCas", "PBF"),
    site_room: str = "HOP",
    message: str | None = None,
) -> DataFrame:
    """Return unshipped animals that are marked for ``site`` in ``lineages`` or requested by tag.

    Tags come from all requests, or from ``message`` if given. Writes a packing list sorted by sex,
    lineage and tag, and its animal counts by cage and sex.
    """
    unshipped_df = read_live_animals(spark, source, ~contains("cage", site_room))
    candidates_df = (
        with_requested_flag(unshipped_df, tag_requests(spark, source, message))
        .withColumn(
            "marked", ends_with("status", site) & contains("lineage", *lineages)
        )
        .filter(col("marked") | col("requested"))
        .select(*"row_id tag cage sex lineage color ear marked requested".split())
    )
    if out:
        out.report(
            "packing_list",
            sort_by_keys(candidates_df, "sex", "lineage", "tag", "row_id"),
        )
        out.report(
            "packing_counts",
            cages.count_by_cage_and_sex(candidates_df).sort("cage", "sex"),
        )
    return candidates_df


def shipment_summary(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    site: str = SECOND_SITE,
) -> DataFrame:
    """Count the animals marked for a site by cage and sex; also write a listing of them."""
    marked_df = read_live_animals(spark, source, ends_with("status", site))
    summary_df = cages.count_by_cage_and_sex(marked_df)
    if out:
        out.report("shipment_summary", summary_df.sort("cage", "sex"))
        sorted_df = sort_by_keys(marked_df, "cage", "tag", "row_id")
        output_columns = ["cage", "sex", "tag", "ear", "color", "birth_date"]
        out.report("shipment_animals", sorted_df.select(*output_columns))
    return summary_df


def cohort_age_summary(
    spark: SparkSession,
    source: str,
    *,
    on_date: date = date(2019, 12, 1),
    male_weeks: WeekRange = (0, 40),
    female_weeks: WeekRange = (0, 28),
) -> DataFrame:
    """Summarize the animals young enough to keep on ``on_date`` by lineage, status and sex.

    Missing animals are included, since they may still be found. An animal that matches both the
    male and female cohorts is counted twice.
    """
    alive_df = read_all_animals(spark, source).filter(
        ~is_dead("dod", CONFIRMED_DEAD_PATTERN)
    )
    members_df = explode_by_cohort(
        alive_df, _age_cohorts_by_sex(on_date, "", male_weeks, female_weeks)
    )
    return summarize(
        members_df, ["lineage", "status", "sex"], animals=count_where(), **birth_range()
    )


def movement_summary(
    spark: SparkSession,
    source: str,
    *,
    on_date: date = SHIPPING_DAY,
    lineage: str = "PB#",
    male_weeks: WeekRange = (8, 13),
    female_weeks: WeekRange = (1, 4),
    sites: Sequence[str] = (SECOND_SITE, "site-c"),
) -> DataFrame:
    """Summarize animals due to move based on age or status, grouped by lineage, sex and status."""
    in_age_range = any_of(
        _age_cohorts_by_sex(on_date, lineage, male_weeks, female_weeks).values()
    )
    is_due = contains("lineage", lineage) & (in_age_range | contains("status", *sites))
    return summarize(
        read_all_animals(spark, source).filter(is_due),
        ["lineage", "sex", "status"],
        tagged=count_non_null("tag"),
        first_listed_birth=first_non_null("birth_date"),
        last_listed_birth=last_non_null("birth_date"),
    )


def transfer_manifest(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    sites: Sequence[str] = ("site-c", "site-d"),
) -> DataFrame:
    """Count distinct cages, tags and lineages marked for ``sites``; also write their values."""
    transfers_df = read_live_animals(spark, source, contains("status", *sites))
    columns_by_alias = {"cages": "cage", "tags": "tag", "lineages": "lineage"}
    counts = {
        alias: distinct_count(column) for alias, column in columns_by_alias.items()
    }
    manifest_df = summarize(transfers_df, ["status"], **counts)
    if out:
        out.report("transfer_manifest", manifest_df.sort("status"))
        out.report(
            "transfer_members",
            unpivot_distinct_values(
                transfers_df, ["status"], list(columns_by_alias.values())
            ),
        )
    return manifest_df


def transfer_genotypes(
    spark: SparkSession, source: str, out: Output | None = None, *, site: str = "site-d"
) -> DataFrame:
    """Report the genotypes and hgRNA totals of animals marked for a site, for the recipient."""
    transfers_df = with_counts(
        read_live_animals(spark, source, contains("status", site))
    )
    genotypes_df = transfers_df.select(
        "row_id", "tag", "genotype", "hgrna_total", "hgrna_active"
    )
    if out:
        out.report("transfer_genotypes", genotypes_df.sort("row_id").drop("row_id"))
    return genotypes_df
