"""Bin packing of retained females into as few shared cages as possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    greatest,
    lit,
    when,
)

from cagebook.functions.status import is_surplus
from cagebook.operators.joins import semi_join, with_group_totals
from cagebook.operators.ranking import add_row_numbers
from cagebook.operators.summaries import count_rows_by_group


def count_retained_females(live_df: DataFrame) -> DataFrame:
    """Count non-surplus females per cage and lineage, for cages that have surplus animals."""
    females_df = live_df.filter((col("sex") == "F") & ~is_surplus("status"))
    groups_df = count_rows_by_group(females_df, ["cage", "lineage"], "group_size")
    return semi_join(groups_df, live_df.filter(is_surplus("status")).select("cage"))


def bin_pack_groups(groups_df: DataFrame) -> DataFrame:
    """Assign each group a target cage (``home``) holding one lineage and at most five animals.

    Groups are never split, and a group of five or more gets its own cage. The algorithm is
    first-fit decreasing, which is optimal for a capacity of five. It is computed in closed form
    from a group's sort position and its lineage's number of groups of each size, so even the
    largest lineage is packed in parallel.
    """
    size = col("group_size")
    ranked_df = with_group_totals(
        add_row_numbers(groups_df, ["lineage", "-group_size", "cage"], "place"),
        ["lineage"],
        spread_by="place",
        first_place=F.min("place"),
        full=count_if(size >= 5),
        fours=count_if(size == 4),
        threes=count_if(size == 3),
        twos=count_if(size == 2),
    )
    target_cage = concat_ws(" / ", "lineage", _target_cage_number() + 1)
    return ranked_df.select("cage", "lineage", "group_size", target_cage.alias("home"))


def _target_cage_number() -> Column:
    size = col("group_size")
    position = col("place") - col("first_place")
    num_full, num_fours, num_threes, num_twos = map(
        col, ["full", "fours", "threes", "twos"]
    )

    # Each group of three or more starts a cage. Groups of two join groups of three, then pair up.
    threes_start = num_full + num_fours
    twos_start = num_full + num_fours + num_threes
    two_index = position - twos_start
    cage_for_two = when(two_index < num_threes, threes_start + two_index).otherwise(
        twos_start + floor((two_index - num_threes) / 2)
    )

    # Singles fill vacancies, given as (first cage, cage count, free slots per cage), then new cages.
    remaining_twos = greatest(num_twos - num_threes, lit(0))
    num_pairs = floor(remaining_twos / 2)
    num_unpaired = remaining_twos % 2
    vacancies = [
        (num_full, num_fours, 1),
        (threes_start + num_twos, greatest(num_threes - num_twos, lit(0)), 2),
        (twos_start, num_pairs, 1),
        (twos_start + num_pairs, num_unpaired, 3),
    ]
    offset = position - twos_start - num_twos
    cases = []
    for first_cage, num_cages, free_slots in vacancies:
        cases.append(
            when(
                offset < num_cages * free_slots, first_cage + floor(offset / free_slots)
            )
        )
        offset = offset - num_cages * free_slots
    cage_for_single = coalesce(
        *cases, twos_start + num_pairs + num_unpaired + floor(offset / 5)
    )

    return (
        when(size >= 3, position)
        .when(size == 2, cage_for_two)
        .otherwise(cage_for_single)
    )
