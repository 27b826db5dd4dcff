"""Skew-tolerant joins for when one cage, tag or lineage holds a large share of all rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
)

from cagebook.functions.text import ColumnOrName

# One salt per bit of a long, so that a group's salts can be aggregated into a single bitmask.
NUM_SALTS = 64


def compute_salt(line_number: ColumnOrName, num_salts: int = NUM_SALTS) -> Column:
    """Compute a salt shared by adjacent rows, so only large or scattered groups get several."""
    return pmod(F.hash(shiftright(line_number, 8)), lit(num_salts))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if neither of the join's shuffles is shared with another
    operator. They are shared when an input has just been grouped by the same keys, or the result
    is about to be. Adding a hash of the keys to the join key prevents this; one bit is enough and
    adds negligible shuffle data. A side that Spark finds to be small is still broadcast.

    An inner join can split both sides. For other join types, ``right`` must have few rows per key.
    """
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"the join key {key} has a different type on each side")
    key_hash = F.hash(*keys).bitwiseAND(1)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (left, right))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all its columns. Null keys never match."""
    return skew_join(rows, keys_df.distinct(), keys_df.columns, "semi").select(
        rows.columns
    )


def anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, the complement of ``semi_join``."""
    return skew_join(rows, keys_df.distinct(), keys_df.columns, "anti").select(
        rows.columns
    )


def with_match_flag(rows: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column that is true for the rows ``semi_join`` would keep."""
    flags = keys_df.distinct().withColumn(flag_col, lit(True))
    flagged = skew_join(rows, flags, keys_df.columns, "left")
    return flagged.select(*rows.columns, col(flag_col).isNotNull().alias(flag_col))


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName = "row_id",
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to every row. Rows with a null key are dropped.

    A window would send each group to one task. Instead, the aggregates are precomputed, replicated
    for every salt that occurs in the group, and joined back on key and salt. A typical cage needs
    one copy, while a very large one is distributed over all salts, each of which AQE can split
    further. ``spread_by`` is an integer column that varies between the rows of a group.
    """
    salted = rows.drop(*aggregates).withColumn("_salt", compute_salt(spread_by))
    groups = salted.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
        sequence(F.min("_salt"), F.max("_salt")).alias("_salt_range"),
        bit_or(expr("shiftleft(1L, _salt)")).alias("_salts_used"),
    )
    replicated = (
        groups.withColumn("_salt", explode("_salt_range"))
        .filter(bit_get("_salts_used", "_salt") == 1)
        .select(*keys, "_salt", *aggregates)
    )
    joined = salted.join(replicated, [*keys, "_salt"])
    return joined.select(*salted.columns, *aggregates).drop("_salt")
