"""Animal inventory reports by lineage and status."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct, unix_date, when

from cagebook.functions.cohorts import is_born_after
from cagebook.functions.status import BREEDER_MARKER, SURPLUS_MARKER
from cagebook.functions.text import contains, matches
from cagebook.operators.summaries import (
    birth_range,
    distinct_count,
    count_non_null,
    unpivot_distinct_values,
    count_rows_by_group,
    max_value,
    distinct_list,
    count_where,
    summarize,
)
from cagebook.plans.inputs import read_all_animals, read_all_records, read_live_animals
from cagebook.sinks.output import Output

YOUNG_AFTER = date(2021, 6, 1)


def _is_young_non_breeder(sex: str, born_after: date) -> Column:
    return (
        (col("sex") == sex)
        & is_born_after(born_after)
        & ~contains("status", BREEDER_MARKER)
    )


def _youngest_first() -> Column:
    return struct(-unix_date("birth_date"), "row_id")


def select_young_stock(
    live_df: DataFrame, sex: str, born_after: date, lineage: str
) -> DataFrame:
    """Summarize young non-breeders of one sex for each lineage matching the ``lineage`` regex."""
    return summarize(
        live_df.filter(
            _is_young_non_breeder(sex, born_after) & matches("lineage", lineage)
        ),
        ["lineage"],
        seen_order=_youngest_first(),
        tagged=count_non_null("tag"),
        **birth_range(),
        statuses=distinct_list("status"),
    )


def status_totals(live_df: DataFrame) -> DataFrame:
    """Count the distinct cages and tags and list the lineages for each status."""
    counts = {"cages": distinct_count("cage"), "tags": distinct_count("tag")}
    return summarize(live_df, ["status"], **counts, lineages=distinct_list("lineage"))


def available_stock(
    spark: SparkSession,
    source: str,
    *,
    sex: str = "F",
    born_after: date = YOUNG_AFTER,
    lineage: str = "",
) -> DataFrame:
    """Summarize young non-breeders of one sex by lineage, listing statuses youngest first.

    ``lineage`` is a regular expression.
    """
    return select_young_stock(
        read_live_animals(spark, source, col("sex") == sex), sex, born_after, lineage
    )


def surplus_stock(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    sex: str = "F",
    born_after: date = YOUNG_AFTER,
) -> DataFrame:
    """Summarize young surplus animals available to give away; also write their cages and tags."""
    young_df = read_live_animals(spark, source, _is_young_non_breeder(sex, born_after))
    surplus_df = young_df.filter(contains("status", SURPLUS_MARKER))
    group_keys = ["status", "lineage"]
    stock_df = summarize(
        surplus_df,
        group_keys,
        cages=distinct_count("cage"),
        tagged=count_non_null("tag"),
        **birth_range(),
    )
    if out:
        out.report("surplus_stock", stock_df.sort(*group_keys))
        members_df = unpivot_distinct_values(
            surplus_df, group_keys, ["cage", "tag"], _youngest_first()
        )
        out.report("surplus_stock_members", members_df)
    return stock_df


def lineage_sex_counts(
    spark: SparkSession, source: str, *, lineage: str = "PB#7"
) -> DataFrame:
    """Count live animals whose lineage contains ``lineage``, grouped by the raw ``sex`` value."""
    return count_rows_by_group(
        read_live_animals(spark, source, contains("lineage", lineage)), ["sex"]
    )


def status_inventory(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Count live animals, cages and tags by lineage and status.

    Also writes each group's tags, and the counts and lineages grouped by status only.
    """
    live_df = read_live_animals(spark, source)
    group_keys = ["lineage", "status"]
    counts = {"cages": distinct_count("cage"), "tags": distinct_count("tag")}
    inventory_df = summarize(
        live_df, group_keys, animals=count_where(), **counts, sexes=distinct_list("sex")
    )
    if out:
        out.report("status_inventory", inventory_df.sort(*group_keys))
        out.report(
            "status_inventory_tags",
            unpivot_distinct_values(live_df, group_keys, ["tag"]),
        )
        out.report("status_totals", status_totals(live_df).sort("status"))
    return inventory_df


def unknown_fate(spark: SparkSession, source: str) -> DataFrame:
    """Summarize animals with no death date or status by lineage and cage, to help locate them."""
    return summarize(
        read_all_animals(spark, source).filter(col("dod").isNull()),
        ["lineage", "cage"],
        dated=count_non_null("birth_date"),
        **birth_range(),
        max_sex=max_value("sex"),
        names=distinct_list("name"),
    )


def frozen_sperm_stock(spark: SparkSession, source: str) -> DataFrame:
    """Count sperm donors by lineage across both tabs, and how many have each column populated.

    Rows are deduplicated by lineage and ``tag_clean``; each row with a null ``tag_clean`` counts
    as a separate donor. Donors with a null lineage form one group.
    """
    columns = ["tag", "genotype", "dob", "father", "mother", "plate"]
    untagged_row_key = when(col("tag_clean").isNull(), struct("origin", "row_id"))
    return (
        read_all_records(spark, source)
        .filter(contains("status", "sperm"))
        .groupBy("lineage", "tag_clean", untagged_row_key)
        .agg(*((count(column) > 0).alias(column) for column in columns))
        .groupBy("lineage")
        .agg(
            count("*").alias("animals"), *(count_if(c).alias(f"n_{c}") for c in columns)
        )
    )
