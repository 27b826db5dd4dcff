"""Cage reports: contents, consolidation candidates and rehousing plans."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cagebook.operators import cages, rehousing
from cagebook.operators.cleaning import with_cage_stats
from cagebook.operators.ranking import build_ranked_listing
from cagebook.operators.spreading import repartition_and_sort
from cagebook.operators.summaries import count_rows_by_group, count_where, summarize
from cagebook.parallel import run_concurrently
from cagebook.plans.inputs import read_live_animals
from cagebook.sinks.output import COMMA, TAB, Output
from cagebook.sinks.scratch import materialize

ALL_CAGES = "AllCages"
FEMALE_CONSOLIDATION = "FemaleCons"
EUTHANASIA = "euthanize_sheet"


class _ReportFormat(NamedTuple):
    build: Callable[[DataFrame, Sequence[str]], DataFrame]
    order: list[str]
    sep: str


_DAILY_REPORTS = {
    ALL_CAGES: _ReportFormat(cages.all_cages, ["-disp_fraction", "cage"], TAB),
    FEMALE_CONSOLIDATION: _ReportFormat(
        cages.females_to_consolidate, ["cage", "status"], TAB
    ),
    EUTHANASIA: _ReportFormat(cages.culling_groups, ["cage", "status"], COMMA),
}


def build_daily_reports(
    live_df: DataFrame,
    out: Output | None = None,
    names: Sequence[str] = tuple(_DAILY_REPORTS),
    within: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build and return the named daily reports, writing them concurrently if ``out`` is given."""
    reports = {name: _DAILY_REPORTS[name].build(live_df, within) for name in names}
    if not out:
        return reports

    def write_report(name: str) -> DataFrame:
        report_df = materialize(reports[name])
        report_format = _DAILY_REPORTS[name]
        out.report(
            name,
            repartition_and_sort(report_df, *within, *report_format.order),
            report_format.sep,
        )
        return report_df

    return dict(
        zip(
            names,
            run_concurrently(
                live_df.sparkSession, (partial(write_report, n) for n in names)
            ),
        )
    )


def cage_summary(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Summarize the size, surplus fraction and contents of each cage.

    Writes ``AllCages``, sorted by surplus fraction in descending order.
    """
    return build_daily_reports(read_live_animals(spark, source), out, [ALL_CAGES])[
        ALL_CAGES
    ]


def female_consolidation(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Summarize the females in partly surplus cages, grouped by cage and status.

    Females from different cages can be housed together, so merging can free these cages. Writes
    both ``FemaleCons`` and ``AllCages``, since the two reports are reviewed together.
    """
    names = [ALL_CAGES, FEMALE_CONSOLIDATION] if out else [FEMALE_CONSOLIDATION]
    return build_daily_reports(read_live_animals(spark, source), out, names)[
        FEMALE_CONSOLIDATION
    ]


def euthanasia_sheet(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """List tags and lineages by cage and status for culling, and write ``euthanize_sheet``."""
    return build_daily_reports(read_live_animals(spark, source), out, [EUTHANASIA])[
        EUTHANASIA
    ]


def rehousing_plan(spark: SparkSession, source: str) -> DataFrame:
    """Assign each group of retained females to a cage, bin packing to minimize the cage count."""
    return rehousing.bin_pack_groups(
        rehousing.count_retained_females(read_live_animals(spark, source))
    )


def surplus_report(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    min_fraction: float = 0.2
) -> DataFrame:
    """Return all animals in cages with a surplus fraction of at least ``min_fraction``.

    Rows are ranked by surplus fraction in descending order. Also writes a summary of all cages.
    """
    live_df = read_live_animals(spark, source)
    output_cols = ["tag", "cage", "sex", "status", "cage_size", "disp_fraction"]
    animals_df = with_cage_stats(live_df).filter(col("disp_fraction") >= min_fraction)
    report_df = build_ranked_listing(
        animals_df, output_cols, ["-disp_fraction", "-cage"]
    )
    if out:
        out.report("surplus_animals", report_df.sort("rank_no"))
        digest_df = cages.describe_cages(live_df, ["sexes", "colors", "statuses"])
        out.report("cage_digest", digest_df.sort("cage"))
    return report_df


def breeder_cages(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the identifying features of the breeders in each cage, for rack checks."""
    return cages.summarize_breeder_cages(read_live_animals(spark, source))


def cage_contents_by_sex(spark: SparkSession, source: str) -> DataFrame:
    """List colours, statuses and lineages by cage and sex, to help tell cage mates apart."""
    aggregates = cages.get_list_aggregates("colors", "statuses", "lineages")
    return summarize(
        read_live_animals(spark, source),
        ["cage", "sex"],
        animals=count_where(),
        **aggregates
    )


def status_crosstab(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Cross-tabulate animals by cage and common status; also write counts for all statuses."""
    live_df = read_live_animals(spark, source)
    crosstab_df = cages.crosstab_statuses(live_df)
    if out:
        out.report("status_crosstab", crosstab_df)
        out.report("status_counts", count_rows_by_group(live_df, ["cage", "status"]))
    return crosstab_df


def solo_housed_males(
    spark: SparkSession,
    source: str,
    *,
    lineages: Sequence[str] = ("1763PB#7", "1763PB#3")
) -> DataFrame:
    """Return the singly housed males of the given lineages."""
    live_df = read_live_animals(spark, source)
    males_df = live_df.filter((col("sex") == "M") & col("lineage").isin(*lineages))
    return cages.filter_singly_housed(males_df, live_df).select(
        "row_id", "tag", "cage", "lineage", "status"
    )


def consecutive_tags(spark: SparkSession, source: str) -> DataFrame:
    """Check whether each cage's tags are consecutive, as expected for a single litter."""
    return cages.check_consecutive_tags(read_live_animals(spark, source), ["cage"])
