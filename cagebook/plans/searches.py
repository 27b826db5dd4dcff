"""Search for animals by tag, age, text or cohort."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from cagebook.functions.cohorts import COHORTS, cohort
from cagebook.functions.genotypes import mutation_score
from cagebook.functions.text import all_of, any_of, starts_with
from cagebook.operators import requests
from cagebook.operators.cleaning import select_preset, with_plate_positions
from cagebook.operators.genotypes import with_alleles, with_counts
from cagebook.operators.ranking import build_ranked_listing, sort_by_keys
from cagebook.operators.requests import AgeWindow, RegexSearch
from cagebook.operators.summaries import count_non_null_by_group
from cagebook.plans.inputs import read_all_animals, read_live_animals, tag_requests
from cagebook.sinks.output import COMMA, Output
from cagebook.sinks.scratch import materialize
from cagebook.sources.tables import read_table

STANDING_SEARCHES = {
    "cages": RegexSearch("cage", "1036|1037"),
    "notes": RegexSearch("notes", "prolapse", ignore_case=True),
    "crosses": RegexSearch("dod", "cross|putative", ignore_case=True),
    "away": RegexSearch("cage", "HOP", keep_empty=True),
}
STANDING_WINDOWS = {
    "young_females": AgeWindow(date(2019, 9, 16), (1, 4), sex="F"),
    "all_young": AgeWindow(date(2019, 10, 4), (0, 10)),
    "main_males": AgeWindow(date(2021, 12, 15), (6.5, 13), "PB#[37]|ins21", "^[Mm]"),
}


def tag_search(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    message: str | None = None,
) -> DataFrame:
    """Return the roster rows matching the tags in each request, or in ``message`` if given.

    Writes a report sorted by lineage.
    """
    matches_df = requests.find_requested_rows(
        read_table(spark, source, "roster"), tag_requests(spark, source, message)
    ).select("request_id", "row_id", "tag", "cage", "sex", "lineage")
    if out:
        out.report(
            "requested_animals",
            sort_by_keys(matches_df, "lineage", "request_id", "row_id"),
            COMMA,
        )
    return matches_df


def cagemates(
    spark: SparkSession, source: str, *, message: str | None = None
) -> DataFrame:
    """Return the live animals listed in any request, or in ``message``, and their cagemates."""
    matches_df = requests.find_requested_with_cagemates(
        read_live_animals(spark, source), tag_requests(spark, source, message)
    )
    return matches_df.select(
        *"row_id requested tag cage ear sex color dob lineage".split()
    )


def age_window_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the birth date range and number of matching animals for each age request."""
    age_requests_df = read_table(spark, source, "age_requests")
    return requests.count_by_age(read_all_animals(spark, source), age_requests_df)


def age_window_animals(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    on_date: date | None = None,
    weeks: tuple[float, float] = (0, 10),
    lineage: str = "",
    sex: str = "",
) -> DataFrame:
    """Return the animals in an age range on ``on_date``, or in ``STANDING_WINDOWS`` if omitted.

    ``lineage`` and ``sex`` are regular expressions. Writes the animals, each window's birth date
    range, and each column's non-null count by window and lineage.
    """
    windows = (
        {"chosen": AgeWindow(on_date, weeks, lineage, sex)}
        if on_date
        else STANDING_WINDOWS
    )
    columns = "tag cage ear sex color birth_date age_days genotype".split()
    members_df = requests.match_age_windows(
        read_all_animals(spark, source), windows
    ).select("window_name", "row_id", *columns, "lineage")
    if out:
        members_df = materialize(members_df)
        group_keys = ["window_name", "lineage"]
        out.report("age_window_animals", members_df.sort(*group_keys, "row_id"))
        out.report(
            "age_window_cells",
            count_non_null_by_group(members_df, group_keys, columns).sort(*group_keys),
        )
        birth_ranges = (
            struct(lit(n).alias(group_keys[0]), *w.birth_range())
            for n, w in windows.items()
        )
        out.report(
            "age_window_births", spark.range(1).select(inline(array(*birth_ranges)))
        )
    return members_df


def text_search(
    spark: SparkSession,
    source: str,
    *,
    pattern: str | None = None,
    column: str = "cage",
    ignore_case: bool = True,
    keep_empty: bool = False,
) -> DataFrame:
    """Return the roster rows matching ``pattern``, or ``STANDING_SEARCHES`` if omitted."""
    searches = STANDING_SEARCHES
    if pattern is not None:
        searches = {pattern: RegexSearch(column, pattern, ignore_case, keep_empty)}
    matches_df = requests.run_searches(read_table(spark, source, "roster"), searches)
    return matches_df.select("search_name", "row_id", "tag", "cell")


def cohort_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return one membership flag per named cohort for each live animal."""
    flags = [cohort(name).alias(name) for name in COHORTS]
    return read_live_animals(spark, source).select("row_id", *flags)


def select_cohort(
    spark: SparkSession,
    source: str,
    *,
    within: Sequence[str] = ("ins", "not_new"),
    outside: Sequence[str] = (),
    where: str = "true",
    preset: str = "brief",
    extra: Sequence[str] = ("status",),
    order: Sequence[str] = ("birth_date",),
    descending: bool = False,
) -> DataFrame:
    """Return a sorted listing of live animals in all ``within`` and no ``outside`` cohorts.

    ``where`` is an additional Spark SQL predicate. It, ``extra`` and ``order`` may reference the
    parsed columns, plate positions, genotype counts, alleles and ``mutation_score``.
    """
    cohort_filter = all_of(map(cohort, within)) & ~any_of(map(cohort, outside))
    selected_df = (
        read_live_animals(spark, source, cohort_filter)
        .transform(with_plate_positions)
        .transform(with_counts)
        .transform(with_alleles)
        .withColumn("mutation_score", mutation_score("genotype"))
        .filter(where)
    )
    sort_keys = [f"-{key}" if descending else key for key in order]
    return select_preset(
        sort_by_keys(selected_df, *sort_keys, "row_id"), preset, *extra
    )


def held_females(spark: SparkSession, source: str) -> DataFrame:
    """Return the females on hold, with the genotype and parents needed to decide on their use."""
    held_df = read_live_animals(spark, source, cohort("held_female"))
    return select_preset(held_df, "standard", "status", "genotype", "father", "mother")


def freezer_samples(
    spark: SparkSession,
    source: str,
    *,
    plate_prefixes: Sequence[str] = ("T", "Plate"),
    except_lineage: str = "J024858-Cas9",
) -> DataFrame:
    """Return tagged animals with no plate in ``notebook_info``, ranked by tag (the tube order)."""
    tube_samples_df = read_table(spark, source, "roster").filter(
        col("tag").isNotNull()
        & ~starts_with("notebook_info", *plate_prefixes)
        & ~col("lineage").eqNullSafe(except_lineage)
    )
    return build_ranked_listing(
        tube_samples_df, ["tag", "cage", "lineage", "notebook_info"], ["tag"]
    )
