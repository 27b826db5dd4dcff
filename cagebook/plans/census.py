"""Census jobs that track colony size over time."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cagebook.functions.cohorts import is_born_after
from cagebook.functions.lineages import LINEAGE_RULES, canonical_lineage
from cagebook.functions.status import DEAD_PATTERN
from cagebook.operators import census
from cagebook.plans.inputs import read_all_records, read_live_animals
from cagebook.sinks.output import COMMA, Output
from cagebook.sinks.scratch import materialize


def write_pivoted_counts(
    out: Output, name: str, births_df: DataFrame, keys: list[str], period_col: str
) -> None:
    """Write birth counts pivoted to one column per period.

    If any periods are collapsed into the ``other`` column, also writes ``<name>_long`` with one
    row per group and period.
    """
    births_df = materialize(births_df)
    pivoted_df = census.pivot_periods(births_df, keys, period_col)
    if "other" in pivoted_df.columns:
        out.report(f"{name}_long", births_df.sort(*keys, period_col), COMMA)
    out.report(name, pivoted_df.sort(*keys), COMMA, blank="-")


def monthly_census(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    born_after: date = date(2021, 8, 1),
) -> DataFrame:
    """Count live animals born after ``born_after`` by lineage, sex and birth month.

    Includes a total across months. Writes the counts pivoted by month, plus a second pivoted
    report of live animals of any age grouped by lineage only.
    """
    young_df = read_live_animals(spark, source, is_born_after(born_after))
    keys = ["lineage", "sex"]
    births_df = census.count_births(young_df, keys, "month_end")
    if out:
        write_pivoted_counts(out, "monthly_census", births_df, keys, "month_end")
        lineage_births_df = census.count_births(
            read_live_animals(spark, source), ["lineage"], "month_end"
        )
        write_pivoted_counts(
            out, "lineage_births", lineage_births_df, ["lineage"], "month_end"
        )
    return births_df


def quarterly_census(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    lineage_rules: Mapping[str, str] = LINEAGE_RULES,
    dead_pattern: str = DEAD_PATTERN,
) -> DataFrame:
    """Count live animals by canonical lineage, sex and birth quarter; write in wide format."""
    live_df = read_live_animals(spark, source, dead_pattern=dead_pattern)
    normalized_df = live_df.withColumn(
        "lineage", canonical_lineage("lineage", lineage_rules)
    )
    keys = ["lineage", "sex"]
    births_df = census.count_births(normalized_df, keys, "quarter_end")
    if out:
        write_pivoted_counts(out, "quarterly_census", births_df, keys, "quarter_end")
    return births_df


def colony_size_by_month(
    spark: SparkSession, source: str, *, until: date = date(2021, 11, 30)
) -> DataFrame:
    """Count animals and cages per lineage at each month end, using birth and death dates.

    Dead animals with no death date are excluded, since the months they were alive are unknown.
    """
    return census.compute_monthly_census(read_all_records(spark, source), until)


def approx_colony_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate distinct counts of all recorded animals and cages, by lineage and overall."""
    return census.estimate_inventory(read_all_records(spark, source))


def approx_lifespan_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of age at death, in days, for each lineage."""
    return census.estimate_lifespan_quantiles(
        read_all_records(spark, source), [25, 50, 75, 95]
    )
