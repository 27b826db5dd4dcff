"""Tests for families, kinship and proposed matings against reference implementations."""

import random
from datetime import date
from itertools import permutations
from pathlib import Path

from pyspark.sql.functions import lit

from cagebook.operators import pedigree
from cagebook.operators.cleaning import with_parsed_cells
from cagebook.operators.kinship import build_sire_dam_pedigree, with_kinship
from cagebook.schemas import ROLES, TABLE_SCHEMAS
from tests import by_hand
from tests.by_hand import group_by
from tests.helpers import (
    NO_BROADCAST,
    bag,
    collect_dicts,
    executed_stages,
    create_df,
    make_numbered_rows,
    rows_shuffled,
)


def generate_sibling_matings(generations: int) -> list[tuple]:
    """Return (tag, father, mother) rows for repeated sibling matings from founders 100 and 101."""
    founders = [("100", None, None), ("101", "bought in", "999")]
    tags = range(102, 100 + 2 * generations)
    return founders + [(str(n), str(n // 2 * 2 - 2), str(n // 2 * 2 - 1)) for n in tags]


# 1 and 2 are each other's father, 3 descends from that cycle, 4 is its own father,
# and 5 has the same animal as both parents.
CYCLIC_PEDIGREE_ROWS = [
    ("1", "2", "100"),
    ("2", "1", None),
    ("3", "2", "101"),
    ("4", "4", None),
    ("5", "4", "4"),
]


def create_records_df(spark, rows):
    roster = create_df(spark, TABLE_SCHEMAS["roster"], rows)
    return with_parsed_cells(roster).withColumn("origin", lit("live"))


def flatten_in_row_order(tables) -> list[dict]:
    rosters = (tables["roster"], tables["roster_archive"])
    return [
        row
        for roster in rosters
        for row in sorted(roster, key=lambda row: row["row_id"])
    ]


def test_generations_handle_deep_pedigrees_and_cycles(spark):
    rows = make_numbered_rows(
        "tag father mother",
        *generate_sibling_matings(20),
        *CYCLIC_PEDIGREE_ROWS,
        ("6", "100", "139")
    )
    actual = collect_dicts(
        pedigree.compute_generations(
            pedigree.build_pedigree(create_records_df(spark, rows))
        )
    )
    expected = {str(n): (n - 100) // 2 for n in range(100, 140)}
    expected |= {"1": None, "2": None, "3": None, "4": 0, "5": 1, "6": 20}
    assert {row["tag_clean"]: row["generation"] for row in actual} == expected


def test_long_ancestry_chain_forms_one_family(spark):
    chain = [(str(n), str(n - 1), None) for n in range(1000, 4000)]
    rows = make_numbered_rows("tag father mother", *chain, ("5", "999", None))
    actual = pedigree.families(pedigree.build_pedigree(create_records_df(spark, rows)))
    assert bag(actual.drop("tag_clean")) == {("1000", 3000): 3000, ("5", 1): 1}


def test_families_match_reference_graph_search(run, tables):
    expected = by_hand.families(flatten_in_row_order(tables))
    assert bag(run("family_groups").rows) == bag(
        (tag, *family) for tag, family in expected.items()
    )


def test_kinship_matches_recursive_definition(spark):
    unrelated_animals = [(str(n), None, None) for n in range(900, 930)]
    family = [*generate_sibling_matings(8), *CYCLIC_PEDIGREE_ROWS, ("6", "100", "113")]
    rows = make_numbered_rows("tag father mother", *family, *unrelated_animals)
    related_tags, unrelated_tags = (
        [row["tag"] for row in subset] for subset in (rows[:-30], rows[-30:])
    )
    pairs = [
        (a, b)
        for tags in (related_tags + ["404"], unrelated_tags)
        for a in tags
        for b in tags
    ]
    actual = with_kinship(
        create_df(spark, "male string, female string", pairs),
        build_sire_dam_pedigree(create_records_df(spark, rows)),
    )
    kinship = by_hand.build_kinship_function(rows)
    assert [kinship("102", "103"), kinship("104", "105"), kinship("5", "5")] == [
        0.25,
        0.375,
        0.75,
    ]
    assert [kinship("3", "100"), kinship("404", "100"), kinship("100", "101")] == [
        None,
        None,
        0,
    ]
    assert bag(actual) == bag((a, b, kinship(a, b)) for a, b in pairs)


def test_kinship_and_ancestors_with_pedigree_skewed_to_one_sire(spark):
    rng = random.Random(8)
    animals = [(str(n), None, None) for n in range(20)]
    for n in range(20, 900):
        father, mother = (str(rng.randrange(n // 2)) for _ in range(2))
        animals.append((str(n), father if n % 3 else "0", mother))
    rows = make_numbered_rows("tag father mother", *animals)
    sire_dam_pedigree = build_sire_dam_pedigree(create_records_df(spark, rows))

    pairs = [(male, str(n)) for n in range(600, 900) for male in ("0", str(n - 1))]
    actual = with_kinship(
        create_df(spark, "male string, female string", pairs), sire_dam_pedigree
    )
    kinship = by_hand.build_kinship_function(rows)
    assert bag(actual) == bag((a, b, kinship(a, b)) for a, b in pairs)

    parents = {tag: parent_tags for tag, *parent_tags in animals}
    actual = (
        pedigree.find_ancestor_pairs(*sire_dam_pedigree)
        .filter("steps > 0")
        .drop("steps")
    )
    assert bag(actual) == bag(
        (a, b) for a in parents for b in by_hand.find_reachable_nodes(a, parents)
    )


def test_pairs_are_not_shuffled_once_per_ancestor(spark, configured):
    ancestors = [(str(n), str(2 * n), str(2 * n + 1)) for n in range(2, 128)]
    litter = [(str(n), "2", "3") for n in range(1000, 1050)]
    pairs = [
        (male, female) for male, *_ in litter for female, *_ in litter if male != female
    ]
    records = create_records_df(
        spark, make_numbered_rows("tag father mother", *ancestors, *litter)
    )
    pairs_df = create_df(spark, "male string, female string", pairs)
    with configured(NO_BROADCAST), executed_stages(spark) as stages:
        actual = bag(
            with_kinship(pairs_df, build_sire_dam_pedigree(records)).select("kinship")
        )
    assert actual == {(0.25,): len(pairs)}
    assert 0 < rows_shuffled(stages) < 10 * len(pairs)


def test_mating_kinship_matches_reference_for_all_planned_pairs(run, tables):
    kinship = by_hand.build_kinship_function(flatten_in_row_order(tables))
    plans = [
        [(plan[role] or "").strip("t") for role in ROLES]
        for plan in tables["breeding_plans"]
    ]
    pairs = {
        (male, female)
        for male, *females in plans
        for female in females
        if male and female
    }
    assert bag(run("mating_kinship").rows) == bag(
        (*pair, kinship(*pair)) for pair in pairs
    )


def test_proposed_matings_use_available_animals_once_and_demote_close_kin_to_tier_2(
    run, tables
):
    assigned_tags = {
        (plan[role] or "").strip("t")
        for plan in tables["breeding_plans"]
        for role in ROLES
        if "compositions1" in plan["source_file"]
    }
    candidates = {}
    for row in sorted(
        by_hand.filter_living(tables["roster"]), key=lambda row: row["row_id"]
    ):
        tag = by_hand.clean_tag(row["tag"])
        birth_date = by_hand.parse_date(row["dob"])
        is_breeding_age = (
            birth_date and 56 <= (date(2021, 12, 15) - birth_date).days <= 280
        )
        is_available = by_hand.status(row["dod"]) == "-" or by_hand.is_surplus(row)
        sex = (row["sex"] or "").lower()
        has_required_fields = tag and row["lineage"] is not None and sex in ("m", "f")
        if (
            is_breeding_age
            and is_available
            and has_required_fields
            and tag not in assigned_tags
        ):
            candidates.setdefault(
                tag,
                (row["lineage"], sex, by_hand.count_active_alleles(row["genotype"])),
            )

    proposed = run("propose_matings")
    used_tags = [
        mating[role] for mating in proposed.rows for role in ROLES if mating[role]
    ]
    assert len(used_tags) == len(set(used_tags))
    kinship = by_hand.build_kinship_function(flatten_in_row_order(tables))

    def has_low_kinship(male: str, female: str) -> bool:
        return kinship(male, female) is not None and kinship(male, female) < 0.25

    by_lineage = group_by(proposed.rows, "lineage")
    for lineage, animals in group_by(candidates.values(), 0).items():
        matings = sorted(by_lineage[lineage], key=lambda mating: mating["mating_no"])
        males, females = (
            sorted(group_by(animals, 1)[sex], reverse=True) for sex in "mf"
        )
        n_full_group_males = (len(females) + 1) // 8 * 4
        assert [
            candidates[mating["male"]] for mating in matings[:n_full_group_males]
        ] == males[:n_full_group_males]
        assert bag(candidates[mating["male"]] for mating in matings) <= bag(
            males[: n_full_group_males + 4]
        )
        dams = [
            mating[role] for mating in matings for role in ROLES[1:] if mating[role]
        ]
        for start in range(0, 2 * len(males), 8):
            group_dams = sorted(
                (candidates[dam] for dam in dams[start : start + 8]), reverse=True
            )
            assert group_dams == females[: 2 * len(males)][start : start + 8]
        for a, b in permutations(matings[: min(4, n_full_group_males)], 2):
            unswapped_score = has_low_kinship(
                a["male"], a["female1"]
            ) + has_low_kinship(b["male"], b["female1"])
            assert unswapped_score >= has_low_kinship(
                a["male"], b["female1"]
            ) + has_low_kinship(b["male"], a["female1"])
        for index, mating in enumerate(matings):
            kinships = [
                kinship(mating["male"], mating[role])
                for role in ROLES[1:]
                if mating[role]
            ]
            assert mating["kinship"] == (None if None in kinships else max(kinships))
            is_tier1 = (
                index < len(matings) / 2
                and None not in kinships
                and max(kinships) < 0.25
            )
            assert mating["tier"] == (1 if is_tier1 else 2)

    plan_files = Path(proposed.out.path("211215-proposed_plans")).glob(
        "*/*/cage_compositions1*"
    )
    written_males = {
        line.split("\t")[0]
        for plan in plan_files
        for line in plan.read_text().splitlines()[1:]
    }
    assert (
        written_males
        == {mating["male"] for mating in proposed.rows if mating["tier"] == 1}
        != set()
    )
