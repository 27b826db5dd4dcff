"""Data quality checks that flag roster rows for manual correction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    left,
    length,
    lit,
    lower,
    md5,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from cagebook.functions.tags import parent_tags
from cagebook.functions.text import all_null, trim_whitespace
from cagebook.operators.cleaning import is_unparseable, with_parsed_cells
from cagebook.operators.joins import semi_join, skew_join, union_by_name
from cagebook.operators.summaries import LIST_SEPARATOR, count_rows_by_group
from cagebook.schemas import ROSTER_COLUMNS, ROSTER_HEADERS
from cagebook.sinks.scratch import materialize


def find_problems(roster: DataFrame, archive: DataFrame) -> DataFrame:
    """Return one row per roster row and ``problem``. Blank and header rows skip other checks."""
    is_header = col("tag").eqNullSafe(ROSTER_HEADERS["tag"])
    checks = {
        "no_tag": col("tag_clean").isNull(),
        "no_cage": col("cage").isNull(),
        "bad_sex": col("sex").isNull() | ~col("sex").isin("F", "M"),
        "bad_dob": is_unparseable("dob", "birth_date"),
        "death_before_birth": col("death_date") < col("birth_date"),
    }
    failed_checks = (
        when(all_null(ROSTER_COLUMNS), lit(["blank"]))
        .when(is_header, lit(["header"]))
        .otherwise(
            array(*(when(condition, name) for name, condition in checks.items()))
        )
    )
    checked_df = materialize(
        with_parsed_cells(roster).select(
            "row_id",
            "tag_clean",
            array_compact(failed_checks).alias("failed"),
            when(~is_header, parent_tags("father", "mother")).alias("parents"),
        )
    )
    tags_df = materialize(
        union_by_name(
            checked_df.select("tag_clean", "row_id"),
            with_parsed_cells(archive).select("tag_clean"),
        )
        .groupBy("tag_clean")
        .agg((count("row_id") > 1).alias("is_repeated"))
    )
    duplicates_df = skew_join(
        checked_df, tags_df.filter("is_repeated"), ["tag_clean"], "semi"
    )

    parents_df = checked_df.select(
        "row_id", "tag_clean", explode("parents").alias("parent")
    )
    is_unknown = col("is_repeated").isNull()
    is_own_parent = col("parent") == col("tag_clean")
    parent_problem = when(is_unknown, "unknown_parent").when(
        is_own_parent, "own_parent"
    )
    joined_df = skew_join(
        parents_df, tags_df.withColumnRenamed("tag_clean", "parent"), ["parent"], "left"
    )
    return union_by_name(
        checked_df.select("row_id", explode("failed").alias("problem")),
        duplicates_df.select("row_id", lit("repeated_tag").alias("problem")),
        joined_df.select("row_id", parent_problem.alias("problem")).dropna().distinct(),
    )


def with_problems(roster: DataFrame, problems: DataFrame) -> DataFrame:
    """Add a ``problems`` column listing each roster row's problems, or null if the row is valid."""
    problem_list = array_join(sort_array(collect_set("problem")), LIST_SEPARATOR)
    return roster.join(
        problems.groupBy("row_id").agg(problem_list.alias("problems")), "row_id", "left"
    )


def _fuzzy_match_keys(text: Column) -> Column:
    """Build join keys that two strings share if and only if their edit distance is at most 1.

    Each key hashes a position and the text before and after a gap of zero or one characters there.
    """

    def build_keys_at(position: Column) -> Column:
        prefix = left(text, position)
        suffixes = (substr(text, position + 1), substr(text, position + 2))
        return array(
            *(
                unhex(md5(concat_ws(":", position, prefix, suffix)))
                for suffix in suffixes
            )
        )

    return array_distinct(
        flatten(transform(sequence(lit(0), length(text)), build_keys_at))
    )


def suggest_spellings(df: DataFrame, column: str, min_ratio: int = 10) -> DataFrame:
    """Suggest the most frequent spelling within one edit of each rare spelling.

    A suggestion must be at least ``min_ratio`` times as frequent as the original. To avoid pairwise
    comparison, each fuzzy match key keeps only its most frequent spelling, and each spelling takes
    the best candidate across its keys.
    """
    normalized = col("folded")
    spellings_df = materialize(
        count_rows_by_group(df, [column]).withColumn(
            "folded", lower(trim_whitespace(column))
        )
    ).withColumn("length", length(normalized))
    frequent_df = spellings_df.filter(col("animals") >= min_ratio)
    lengths = explode(sequence(col("length") - 1, col("length") + 1)).alias("length")
    similar_length_df = semi_join(spellings_df, frequent_df.select(lengths))

    match_key = explode(_fuzzy_match_keys(normalized))
    rank = struct((-col("animals")).alias("rarity"), col(column).alias("spelling"))
    best_per_key_df = (
        frequent_df.withColumn("key", match_key)
        .groupBy("key")
        .agg(F.min(rank).alias("best"))
    )
    return (
        skew_join(
            similar_length_df.withColumn("key", match_key), best_per_key_df, ["key"]
        )
        .filter(col("best.spelling") != col(column))
        .filter(-col("best.rarity") >= col("animals") * min_ratio)
        .groupBy(column, "animals")
        .agg(
            F.min("best")["spelling"].alias("suggestion"),
            (-F.min("best")["rarity"]).alias("suggestion_animals"),
        )
    )
