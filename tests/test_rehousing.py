"""Tests for bin packing groups of females into cages."""

from collections import Counter
from functools import cache
from itertools import product
from operator import sub

from cagebook.operators.rehousing import bin_pack_groups
from tests import by_hand
from tests.by_hand import group_by
from tests.helpers import collect_dicts, create_df

GROUP_SIZES = [1, 2, 3, 4]
VALID_HOME_PACKINGS = [
    packing
    for packing in product(range(6), repeat=len(GROUP_SIZES))
    if 0 < sum(size * count for size, count in zip(GROUP_SIZES, packing)) <= 5
]


@cache
def fewest_homes(groups_by_size: tuple[int, ...]) -> int:
    remainders = (
        tuple(map(sub, groups_by_size, packing)) for packing in VALID_HOME_PACKINGS
    )
    return min(
        (
            1 + fewest_homes(remaining)
            for remaining in remainders
            if min(remaining) >= 0
        ),
        default=0,
    )


def assert_optimal_packing(plan: list[dict]) -> None:
    for cage_groups in group_by(plan, "home").values():
        assert len({group["lineage"] for group in cage_groups}) == 1
        assert (
            len(cage_groups) == 1
            or sum(group["group_size"] for group in cage_groups) <= 5
        )
    for groups in group_by(plan, "lineage").values():
        sizes = [group["group_size"] for group in groups]
        min_cages = sum(size >= 5 for size in sizes) + fewest_homes(
            tuple(map(sizes.count, GROUP_SIZES))
        )
        assert len({group["home"] for group in groups}) == min_cages


def test_bin_packing_minimizes_cages_for_all_size_combinations(spark):
    groups = [
        (f"{size}-{index}", str(size_counts), size)
        for size_counts in product(
            range(13), range(6), range(4), range(3), range(2), range(2)
        )
        for size, count in zip([1, 2, 3, 4, 5, 9], size_counts)
        for index in range(count)
    ]
    schema = "cage string, lineage string, group_size bigint"
    plan = collect_dicts(bin_pack_groups(create_df(spark, schema, groups)))
    assert len(plan) == len(groups)
    assert_optimal_packing(plan)


def test_rehousing_plan_covers_all_retained_females(run, tables):
    live_rows = by_hand.filter_living(tables["roster"])
    cages_with_surplus = {row["cage"] for row in live_rows if by_hand.is_surplus(row)}
    retained_counts = Counter(
        (row["cage"], row["lineage"])
        for row in live_rows
        if row["sex"] == "F" and row["lineage"] is not None
        if row["cage"] in cages_with_surplus and not by_hand.is_surplus(row)
    )
    plan = run("rehousing_plan").rows
    assert {
        (group["cage"], group["lineage"]): group["group_size"] for group in plan
    } == retained_counts
    assert len(plan) == len(retained_counts)
    assert_optimal_packing(plan)
