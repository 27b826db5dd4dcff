"""Batch lookups of requested animals by tag, age or text pattern."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    create_map,
    date_sub,
    datediff,
    explode,
    flatten,
    length,
    lit,
    sequence,
    transform,
    when,
)

from cagebook.functions.dates import earliest_birth, is_age_between, latest_birth
from cagebook.functions.tags import mentioned_numbers
from cagebook.functions.text import matches
from cagebook.operators.joins import (
    semi_join,
    skew_join,
    union_by_name,
    with_match_flag,
)
from cagebook.sinks.scratch import materialize

# Lengths of the n-grams used as join keys between search strings and values that may contain them.
_NGRAM_LENGTHS = [0, 1, 2, 4, 8, 16, 32]
_CRITERIA_COLUMNS = ["lineage_text", "sex_text"]


class RegexSearch(NamedTuple):
    """A regular expression to search for in a column."""

    column: str
    pattern: str
    ignore_case: bool = False
    keep_empty: bool = False

    def test(self) -> Column:
        return matches(
            self.column,
            self.pattern,
            ignore_case=self.ignore_case,
            on_null=self.keep_empty,
        )


class AgeWindow(NamedTuple):
    """An age range in weeks as of a date, with regex filters for lineage and sex."""

    on_date: date
    weeks: tuple[float, float]
    lineage: str = ""
    sex: str = ""

    def test(self) -> Column:
        matches_criteria = matches("lineage", self.lineage) & matches("sex", self.sex)
        return matches_criteria & is_age_between("birth_date", self.on_date, self.weeks)

    def birth_range(self) -> list[Column]:
        as_of_date, (min_weeks, max_weeks) = lit(self.on_date), map(lit, self.weeks)
        return [
            earliest_birth(as_of_date, max_weeks).alias("earliest_birth"),
            latest_birth(as_of_date, min_weeks).alias("latest_birth"),
        ]


def explode_by_cohort(
    df: DataFrame, cohorts: Mapping[str, Column], output_col: str = "cohort"
) -> DataFrame:
    """Return each row once per matching cohort, labeled with the cohort name, in a single pass."""
    memberships = array(
        *(when(condition, label) for label, condition in cohorts.items())
    )
    return df.withColumn(output_col, explode(memberships)).dropna(subset=[output_col])


def run_searches(df: DataFrame, searches: Mapping[str, RegexSearch]) -> DataFrame:
    """Return each row once per matching search, with ``search_name`` and the searched ``cell``."""
    conditions = {name: search.test() for name, search in searches.items()}
    searched_values = [
        when(col("search_name") == name, col(search.column))
        for name, search in searches.items()
    ]
    return explode_by_cohort(df, conditions, "search_name").withColumn(
        "cell", coalesce(*searched_values)
    )


def match_age_windows(
    animals: DataFrame, windows: Mapping[str, AgeWindow]
) -> DataFrame:
    """Return each row once per matching window, with ``window_name`` and ``age_days`` on its date."""
    matched_df = explode_by_cohort(
        animals, {name: w.test() for name, w in windows.items()}, "window_name"
    )
    as_of_dates = [
        when(col("window_name") == name, w.on_date) for name, w in windows.items()
    ]
    age = datediff(coalesce(*as_of_dates), "birth_date")
    return matched_df.withColumn("age_days", age.cast("bigint"))


def extract_requested_tags(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct number in its message."""
    return requests.select(
        "request_id", explode(mentioned_numbers("message")).alias("tag")
    )


def find_requested_rows(
    df: DataFrame, requests: DataFrame, column: str = "tag"
) -> DataFrame:
    """Join each request to the rows whose raw ``column`` value is a number in its message."""
    return skew_join(
        extract_requested_tags(requests).withColumnRenamed("tag", column), df, [column]
    )


def with_requested_flag(df: DataFrame, requests: DataFrame) -> DataFrame:
    return with_match_flag(
        df, extract_requested_tags(requests).select("tag"), "requested"
    )


def find_requested_with_cagemates(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all rows for cages that hold a requested animal, with a ``requested`` flag."""
    cages_df = semi_join(df, extract_requested_tags(requests).select("tag")).select(
        "cage"
    )
    return with_requested_flag(semi_join(df, cages_df), requests)


def count_by_age(animals: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the birth date range and the number of matching animals for each age request.

    To avoid a range join between requests and animals, births are counted per day for each distinct
    pair of criteria. A request's count is then the difference between two running totals.
    """
    ranges_df = requests.fillna("", subset=_CRITERIA_COLUMNS).withColumns(
        {
            "earliest_birth": earliest_birth("on_date", "oldest_weeks"),
            "latest_birth": latest_birth("on_date", "youngest_weeks"),
        }
    )
    endpoint_signs = create_map(
        date_sub("earliest_birth", 1), lit(-1), "latest_birth", lit(1)
    )
    endpoints_df = ranges_df.filter(
        col("earliest_birth") <= col("latest_birth")
    ).select(
        "request_id", *_CRITERIA_COLUMNS, explode(endpoint_signs).alias("day", "sign")
    )

    day = col("birth_date").alias("day")
    births_df = materialize(animals.groupBy("lineage", "sex", day).count())
    criteria_df = ranges_df.select(_CRITERIA_COLUMNS).distinct()
    lineages_df = _substring_join(
        births_df.select("lineage"), criteria_df.select("lineage_text")
    )
    matched_df = skew_join(
        births_df, skew_join(lineages_df, criteria_df, ["lineage_text"]), ["lineage"]
    ).filter(col("sex").contains(col("sex_text")))
    # Each window partition has one row per day, so its size is bounded even for common criteria.
    window_spec = Window.partitionBy(*_CRITERIA_COLUMNS).orderBy("day")
    running_totals_df = (
        union_by_name(matched_df, endpoints_df)
        .groupBy(*_CRITERIA_COLUMNS, "day")
        .agg(F.sum("count").alias("born"))
        .select(
            *_CRITERIA_COLUMNS,
            "day",
            F.sum("born").over(window_spec).alias("born_so_far")
        )
    )
    counts_df = (
        skew_join(endpoints_df, running_totals_df, [*_CRITERIA_COLUMNS, "day"])
        .groupBy("request_id")
        .agg(F.sum(col("sign") * col("born_so_far")).alias("animals"))
    )
    return (
        ranges_df.select("request_id", "earliest_birth", "latest_birth")
        .join(counts_df, "request_id", "left")
        .fillna({"animals": 0})
    )


def _substring_join(values_df: DataFrame, substrings_df: DataFrame) -> DataFrame:
    """Pair each distinct value with each distinct substring that it contains.

    Candidate pairs come from an equi-join of each substring's prefix with the values' n-grams.
    """
    value, substring = (col(*df.columns) for df in (values_df, substrings_df))
    ngrams = transform(
        sequence(lit(1), length(value) + 1),
        lambda start: array(*(value.substr(start, lit(n)) for n in _NGRAM_LENGTHS)),
    )
    prefixes = [
        when(length(substring) >= n, substring.substr(1, n)) for n in _NGRAM_LENGTHS
    ]
    candidates_df = skew_join(
        values_df.distinct().withColumn(
            "fragment", explode(array_distinct(flatten(ngrams)))
        ),
        substrings_df.distinct().withColumn("fragment", coalesce(*reversed(prefixes))),
        ["fragment"],
    )
    return candidates_df.filter(value.contains(substring)).drop("fragment")
