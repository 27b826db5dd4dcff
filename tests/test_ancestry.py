"""Test the shuffle volume of ancestry traversal."""

from cagebook.operators.graphs import find_reachable
from cagebook.plans.pedigree import breeder_ancestry
from tests.helpers import (
    NO_BROADCAST,
    bag,
    executed_stages,
    create_df,
    make_numbered_rows,
    rows_shuffled,
    write_table,
)


def test_animals_without_offspring_are_shuffled_only_once(spark, tmp_path, configured):
    pedigree_rows = [
        ("1",),
        ("2", "1"),
        ("3", None, None, "breeder"),
        ("t3", "9/t2"),
        ("4", None, "4"),
    ]
    pups = [(str(n), "2", "3") for n in range(100, 1100)]
    write_table(
        tmp_path,
        "roster",
        make_numbered_rows("tag father mother dod", *pedigree_rows, *pups),
    )
    write_table(
        tmp_path, "roster_archive", make_numbered_rows("tag mother", ("1", "4"))
    )
    with configured(NO_BROADCAST), executed_stages(spark) as stages:
        assert bag(breeder_ancestry(spark, str(tmp_path))) == {("3", 3, 1, 3): 1}
    assert 0 < rows_shuffled(stages) < 1.5 * len(pups)


def test_visited_nodes_are_not_reshuffled_in_later_hops(spark, configured):
    seeds_df = create_df(spark, "search int, node int", [(n, 0) for n in range(100)])
    edges_df = create_df(spark, "a int, b int", [(0, n) for n in range(1, 21)])
    with configured(NO_BROADCAST), executed_stages(spark) as stages:
        assert bag(find_reachable(seeds_df, edges_df, ["search"]).select("steps")) == {
            (0,): 100,
            (1,): 2000,
        }
    assert 0 < rows_shuffled(stages) < 4 * 2000
