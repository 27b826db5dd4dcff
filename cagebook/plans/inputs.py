"""Shared readers for the jobs' input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cagebook.functions.status import DEAD_PATTERN
from cagebook.operators.cleaning import (
    filter_living,
    union_with_archive,
    with_parsed_cells,
)
from cagebook.sources.tables import read_table


def read_all_animals(spark: SparkSession, source: str) -> DataFrame:
    """Read and parse every row of the roster (the live tab)."""
    return with_parsed_cells(read_table(spark, source, "roster"))


def read_live_animals(
    spark: SparkSession,
    source: str,
    condition: Column | None = None,
    dead_pattern: str = DEAD_PATTERN,
) -> DataFrame:
    """Read and parse the rows of live, caged animals, optionally filtered by ``condition``."""
    return filter_living(read_table(spark, source, "roster"), condition, dead_pattern)


def both_tabs(spark: SparkSession, source: str) -> DataFrame:
    """Return the union of the raw roster and archive rows."""
    roster_df, archive_df = (
        read_table(spark, source, name) for name in ("roster", "roster_archive")
    )
    return union_with_archive(roster_df, archive_df)


def read_all_records(spark: SparkSession, source: str) -> DataFrame:
    """Read and parse every row of the roster and the archive."""
    return with_parsed_cells(both_tabs(spark, source))


def tag_requests(
    spark: SparkSession, source: str, message: str | None = None
) -> DataFrame:
    """Read the ``tag_requests`` table, or build a single-row request from ``message`` if given."""
    if message is None:
        return read_table(spark, source, "tag_requests")
    return spark.range(1).select(
        col("id").alias("request_id"), lit(message).alias("message")
    )
