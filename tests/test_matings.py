"""Tests for assigning mating pairs within swap groups of males."""

from cagebook.operators.kinship import build_sire_dam_pedigree
from cagebook.operators.matings import SWAP_GROUP_SIZE, assign_mating_pairs
from tests.helpers import NO_BROADCAST, bag, executed_stages, create_df


def test_swap_group_permutations_are_not_shuffled(spark, configured):
    animals = [(f"m{n}", "A", True, 1, n) for n in range(40)]
    animals += [(f"f{n}", "A", False, 1, n) for n in range(80)]
    schema = "tag_clean string, lineage string, is_male boolean, hgrna_active int, rank_no bigint"
    records = create_df(
        spark,
        "tag_clean string, origin string, row_id bigint, father string, mother string",
        [(tag, "live", n) for n, (tag, *_) in enumerate(animals)],
    )
    with configured(NO_BROADCAST), executed_stages(spark) as stages:
        pairs_df = assign_mating_pairs(
            create_df(spark, schema, animals), build_sire_dam_pedigree(records), 0.25
        )
        actual = bag(pairs_df.select("male", "female"))
    assert actual == bag((f"m{n // 2}", f"f{n}") for n in range(80))
    assert max(stage.rows_shuffled for stage in stages) == 80 * SWAP_GROUP_SIZE
