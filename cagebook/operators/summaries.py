"""Grouped aggregations that combine distinct lists and counts with standard aggregates.

>>> summarize(live, ["cage"], animals=count_where(), tags=distinct_list("tag"), born=min_value("birth_date"))
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from cagebook.functions.text import ColumnOrName, as_column
from cagebook.operators.joins import NUM_SALTS, compute_salt, union_by_name
from cagebook.operators.ranking import add_row_numbers
from cagebook.operators.sifting import split_by_bloom_filter
from cagebook.operators.spreading import spread
from cagebook.sinks.scratch import materialize

LIST_SEPARATOR = "|"
# Even with this many rows for every salt, a group is only a fraction of one ``spread`` partition.
SMALL_ROWS_PER_SALT = 512


class Measure(NamedTuple):
    """A partial aggregate and the function that merges its results.

    ``whole`` is the single-stage aggregate over an entire group, if it differs from ``partial``.
    """

    partial: Column
    merge: Callable[[Column], Column]
    whole: Column | None = None


class DistinctValues(NamedTuple):
    """An aggregate that lists or counts the distinct values of a string expression."""

    value: Column
    listed: bool


def distinct_list(column: ColumnOrName, null_as: str = "-") -> DistinctValues:
    """List the distinct values in first-seen order, separated by ``|``."""
    return DistinctValues(
        coalesce(as_column(column).cast("string"), lit(null_as)), True
    )


def distinct_count(column: ColumnOrName) -> DistinctValues:
    """Count the distinct non-null values."""
    return DistinctValues(as_column(column).cast("string"), False)


def count_where(condition: Column | None = None) -> Measure:
    """Count the rows that meet the condition, or all rows if none is given."""
    return Measure(count("*") if condition is None else count_if(condition), F.sum)


def count_non_null(column: ColumnOrName) -> Measure:
    """Count the rows in which the column is not null."""
    return Measure(count(column), F.sum)


def min_value(column: ColumnOrName) -> Measure:
    return Measure(F.min(column), F.min)


def max_value(column: ColumnOrName) -> Measure:
    return Measure(F.max(column), F.max)


def birth_range() -> dict[str, Measure]:
    return {
        "first_birth": min_value("birth_date"),
        "last_birth": max_value("birth_date"),
    }


def mean(column: ColumnOrName) -> Measure:
    sum_and_count = struct(F.sum(column).alias("total"), count(column).alias("rows"))
    return Measure(
        sum_and_count,
        lambda partial: try_divide(F.sum(partial["total"]), F.sum(partial["rows"])),
        try_divide(sum_and_count["total"], sum_and_count["rows"]),
    )


def first_non_null(column: ColumnOrName) -> Measure:
    """Take the first non-null value in ``row_id`` order."""
    first = F.min(_value_with_row_id(column))
    return Measure(first, lambda partial: F.min(partial)["value"], first["value"])


def last_non_null(column: ColumnOrName) -> Measure:
    """Take the last non-null value in ``row_id`` order."""
    last = F.max(_value_with_row_id(column))
    return Measure(last, lambda partial: F.max(partial)["value"], last["value"])


def _value_with_row_id(column: ColumnOrName) -> Column:
    value = as_column(column)
    return when(value.isNotNull(), struct("row_id", value.alias("value")))


def summarize(
    rows: DataFrame,
    keys: Sequence[str],
    seen_order: ColumnOrName = "row_id",
    *,
    mostly_small: bool = False,
    **aggregates: Measure | DistinctValues,
) -> DataFrame:
    """Return one row per group of non-null keys, with a column for each of the ``aggregates``.

    A large group's rows are never collected in one task. They are pre-aggregated to one row per
    distinct value with its first-seen position, so a task holds little more than the output list.

    This costs a second shuffle, which does not benefit small groups. ``mostly_small`` skips that
    shuffle for them, at the cost of an eager extra pass over ``rows`` to count the group sizes.
    """
    distinct_aggs = {
        name: agg for name, agg in aggregates.items() if isinstance(agg, DistinctValues)
    }
    measures = {
        name: agg for name, agg in aggregates.items() if isinstance(agg, Measure)
    }
    partials = [measure.partial.alias(name) for name, measure in measures.items()]
    rows = rows.dropna(subset=list(keys))
    if not distinct_aggs:
        merged = [
            measure.merge(col(name)).alias(name) for name, measure in measures.items()
        ]
        return rows.groupBy(*keys).agg(*partials).groupBy(*keys).agg(*merged)
    if mostly_small:
        large_keys_df = materialize(_find_large_group_keys(rows, keys))
        if large_keys_df.isEmpty():
            return _summarize_small_groups(rows, keys, seen_order, aggregates)
        # The Bloom filter tests the group key, so a false positive never splits a small group.
        large_df, small_df = split_by_bloom_filter(rows, large_keys_df)
        return union_by_name(
            _summarize_small_groups(small_df, keys, seen_order, aggregates),
            summarize(large_df, keys, seen_order, **aggregates),
        )

    partition_keys = list(keys)
    is_salted = len(distinct_aggs) > 1 and all(
        agg.listed for agg in distinct_aggs.values()
    )
    if is_salted:
        # Listed groups are mostly tiny, so one salted shuffle of the input moves far less data than
        # shuffling an exploded row per field. Pre-aggregation then runs within each partition.
        partition_keys.append("_salt")
        num_salts = max(
            NUM_SALTS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        rows = spread(
            rows.withColumn("_salt", compute_salt("row_id", num_salts)), *partition_keys
        )
    values = array(*(agg.value for agg in distinct_aggs.values()))
    partial_df = (
        rows.select("*", posexplode(values).alias("_field", "_value"))
        .groupBy(*partition_keys, "_field", "_value")
        .agg(F.min(seen_order).alias("_seen"), *partials)
    )
    if is_salted:
        # Each task sorts its whole partition to build the lists, so bound that partition size too.
        partial_df = spread(partial_df, *keys)

    # Each field's partials cover every input row once, so merge measures from the first field only.
    columns = {
        name: measure.merge(when(col("_field") == 0, col(name)))
        for name, measure in measures.items()
    }
    for index, (name, agg) in enumerate(distinct_aggs.items()):
        columns[name] = (
            _list_field_values(index) if agg.listed else _count_field_values(index)
        )
    return partial_df.groupBy(*keys).agg(
        *(columns[name].alias(name) for name in aggregates)
    )


def _find_large_group_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of groups that may be too large for one task, each up to once per salt."""
    partition_keys = [*keys, "_salt"]
    salted_df = spread(
        rows.select(*keys, compute_salt("row_id").alias("_salt")), *partition_keys
    )
    counts_df = count_rows_by_group(salted_df, partition_keys, "_rows")
    return counts_df.filter(col("_rows") > SMALL_ROWS_PER_SALT).select(*keys)


def _summarize_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    seen_order: ColumnOrName,
    aggregates: Mapping[str, Measure | DistinctValues],
) -> DataFrame:
    """Aggregate with a single shuffle, for groups small enough to collect in one task."""

    def build_agg_expr(agg: Measure | DistinctValues) -> Column:
        if isinstance(agg, Measure):
            return agg.partial if agg.whole is None else agg.whole
        if not agg.listed:
            return size(collect_set(agg.value)).cast("bigint")
        return _concat_distinct_values(
            struct(as_column(seen_order).alias("_seen"), agg.value.alias("_value"))
        )

    grouped = spread(rows, *keys).groupBy(*keys)
    return grouped.agg(
        *(build_agg_expr(agg).alias(name) for name, agg in aggregates.items())
    )


def _list_field_values(field_index: int) -> Column:
    return _concat_distinct_values(
        when(col("_field") == field_index, struct("_seen", "_value"))
    )


def _concat_distinct_values(entry: Column) -> Column:
    sorted_values = sort_array(collect_list(entry))["_value"]
    return array_join(array_distinct(sorted_values), LIST_SEPARATOR)


def _count_field_values(field_index: int) -> Column:
    return count(when(col("_field") == field_index, col("_value")))


def unpivot_distinct_values(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    seen_order: ColumnOrName = "row_id",
) -> DataFrame:
    """Unpivot string columns to one row per distinct value, for groups too large to list in a cell.

    Rows are sorted by group, ``field``, and the first-seen position of each ``value``.
    """
    return (
        rows.select(*keys, *columns, as_column(seen_order).alias("_seen"))
        .unpivot([*keys, "_seen"], list(columns), "field", "value")
        .dropna(subset=[*keys, "value"])
        .groupBy(*keys, "field", "value")
        .agg(F.min("_seen").alias("_seen"))
        .orderBy(*keys, "field", "_seen")
        .drop("_seen")
    )


def count_rows_by_group(
    rows: DataFrame, keys: Sequence[str], name: str = "animals"
) -> DataFrame:
    """Count the rows in each group of non-null keys."""
    return rows.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias(name))


def count_non_null_by_group(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count each group's rows as ``animals`` and each column's non-null values as ``n_<column>``."""
    counts = [count(column).alias(f"n_{column}") for column in columns]
    grouped = rows.dropna(subset=list(keys)).groupBy(*keys)
    return grouped.agg(count("*").alias("animals"), *counts)


def index_distinct_values(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Count the rows per distinct value, including null, and index from 0 in first-seen order."""
    counts_df = rows.groupBy(column).agg(
        count("*").alias("animals"), F.min("row_id").alias("_seen")
    )
    return add_row_numbers(counts_df, ["_seen"], name, start=0).drop("_seen")
