"""Test roster cleaning on a small dataset with hand-computed expected results."""

import logging

import pytest

from cagebook.operators import cages, cleaning
from cagebook.operators.cleaning import CleaningConfig
from cagebook.plans.roster import live_roster
from cagebook.schemas import TABLE_SCHEMAS
from tests.helpers import bag, collect_dicts, create_df, make_numbered_rows, write_table

ROSTER = make_numbered_rows(
    "tag cage sex dob dod lineage",
    ("5001", "NRB1", "F", "2021-08-01", "Dispensible", "pb7"),
    ("t5002", "NRB1", "F", "8/15/2021", None, "pb7"),
    ("5003", "NRB1", "F", "2021-09-02", "transferred out", "pb7"),
    ("5004", "NRB1", "F", "2021-09-02", "2021-10-01", "pb7"),
    ("5005", "hat2", "M", "unknown", "breeder", "1763PB#3"),
    ("5006", "AA3", "F", "2021-06-30", " disp ", "ins21"),
    ("5007", "AA3", "F", "2021-06-30", "f.d.", "ins21"),
    (None, None, None, None, "Dissected", None),
    (),
)


@pytest.fixture
def roster(spark):
    return create_df(spark, TABLE_SCHEMAS["roster"], ROSTER)


def figures(cleaned_df) -> dict[int, tuple[int, int]]:
    return {
        row["row_id"]: (row["disp_count"], row["cage_size"])
        for row in collect_dicts(cleaned_df)
    }


def test_transferred_animal_is_dropped_but_included_in_cage_stats(roster):
    expected = {
        1: (1, 4),
        2: (1, 4),
        4: (1, 4),
        5: (0, 1),
        6: (1, 2),
        7: (1, 2),
        8: (0, 1),
    }
    assert figures(cleaning.clean(roster)) == expected


def test_dropped_dead_animal_is_excluded_from_cage_stats(roster):
    expected = {1: (1, 3), 2: (1, 3), 5: (0, 1), 6: (1, 1), 8: (0, 1)}
    assert figures(cleaning.clean(roster, CleaningConfig(drop_dead=True))) == expected


def test_facility_filter_is_case_insensitive(roster):
    assert set(figures(cleaning.clean(roster, cleaning.ALL_FILTERS_CONFIG))) == {
        1,
        2,
        5,
    }


def test_cage_stats_overwrite_existing_columns(roster):
    stats_df = cleaning.with_cage_stats(cleaning.filter_living(roster))
    recomputed_df = cleaning.with_cage_stats(stats_df.filter("row_id < 3"))
    assert sorted(recomputed_df.columns) == sorted(stats_df.columns)
    assert figures(recomputed_df) == {1: (1, 2), 2: (1, 2)}


def test_only_partly_surplus_cages_are_consolidated(roster):
    groups_df = cages.females_to_consolidate(cleaning.filter_living(roster))
    assert bag(groups_df.select("cage", "status", "tags")) == bag(
        [
            ("NRB1", "dispensible", "5001"),
            ("NRB1", "-", "t5002"),
            ("NRB1", "transferred out", "5003"),
        ]
    )


def test_every_stage_is_counted_even_for_empty_input(roster):
    stages = ["loaded", "alive", "on_site", "facility"]
    counts_df = cleaning.count_cleaning_stages(
        roster, cleaning.ALL_FILTERS_CONFIG
    ).drop("needs_reorg")
    assert bag(counts_df) == bag(zip(stages, [8, 6, 5, 3], [4, 4, 4, 2]))
    zero_counts_df = cleaning.count_cleaning_stages(
        roster.limit(0), cleaning.ALL_FILTERS_CONFIG
    )
    assert bag(zero_counts_df) == bag((stage, 0, 0, False) for stage in stages)


@pytest.mark.parametrize(("cage_count", "warns"), [(199, False), (200, True)])
def test_warns_when_colony_reaches_200_cages(
    spark, tmp_path, out, caplog, cage_count, warns
):
    write_table(
        tmp_path,
        "roster",
        make_numbered_rows("cage", *[(f"NRB{n}",) for n in range(cage_count)]),
    )
    with caplog.at_level(logging.WARNING):
        live_roster(spark, str(tmp_path), out)
    assert ("should be reorganised" in caplog.text) == warns
