"""Sorting, row numbering and top-N selection without moving a table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    get,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from cagebook.operators.joins import with_group_totals
from cagebook.sinks.scratch import materialize

# monotonically_increasing_id stores the position within a partition in this many low bits.
_POSITION_BITS = 33


def parse_sort_keys(keys: Sequence[str]) -> list[Column]:
    """Convert column names to sort expressions. A leading ``-`` means descending; nulls go last."""
    return [
        desc_nulls_last(key[1:]) if key.startswith("-") else asc_nulls_last(key)
        for key in keys
    ]


def sort_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.orderBy(parse_sort_keys(keys))


def add_row_numbers(
    df: DataFrame,
    order: Sequence[str],
    output_col: str = "rank_no",
    *,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers, globally or ``within`` groups of non-null keys.

    ``order`` must have no ties. The rows are range-sorted and materialized once, which keeps each
    row's partition and position stable even if executors fail. A row's number is its position plus
    the sizes of all preceding partitions, so a large group spans many tasks, as the table does.
    """
    sorted_df = materialize(
        sort_by_keys(df, *within, *order).withColumn(
            "_place", monotonically_increasing_id()
        )
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    position = col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)

    size_by_partition = dict(sorted_df.groupBy(partition_id).count().collect())
    sizes = [
        size_by_partition.get(n, 0) for n in range(max(size_by_partition, default=0))
    ]
    offsets = expr(
        f"array({', '.join(f'{n}L' for n in accumulate(sizes, initial=start))})"
    )
    numbered_df = sorted_df.withColumn(
        output_col, get(offsets, partition_id) + position
    ).drop("_place")
    if not within:
        return numbered_df
    return (
        with_group_totals(
            numbered_df, within, spread_by=output_col, _group_start=F.min(output_col)
        )
        .withColumn(output_col, col(output_col) - col("_group_start") + start)
        .drop("_group_start")
    )


def build_ranked_listing(
    df: DataFrame, columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return ``row_id``, ``rank_no`` and ``columns``, ranked by ``order`` and then ``row_id``.

    The sort keys in ``order`` must be among the selected columns.
    """
    ranked_df = add_row_numbers(df.select("row_id", *columns), [*order, "row_id"])
    return ranked_df.select("row_id", "rank_no", *columns)


def get_top_n_rows(
    df: DataFrame, order: Sequence[str], n: int, *, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, globally or per group, numbered as ``rank_no``.

    Spark applies the limit in every task before the shuffle, so skewed groups are not a problem.
    """
    candidates_df = df if within else sort_by_keys(df, *order).limit(n)
    rank = row_number().over(
        Window.partitionBy(*within).orderBy(parse_sort_keys(order))
    )
    return (
        candidates_df.withColumn("rank_no", rank)
        .filter(col("rank_no") <= n)
        .withColumn("rank_no", col("rank_no").cast("bigint"))
    )
