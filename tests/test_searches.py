"""Tests for search jobs with non-default options."""

import pytest

from cagebook.plans import plates, searches
from tests.helpers import bag, make_numbered_rows, write_table


@pytest.fixture
def source(tmp_path) -> str:
    roster = make_numbered_rows(
        "tag cage sex genotype dod plate",
        ("12", "NRB1", "M", "score:2.5", None, "T1-A10"),
        ("t12", "NRB2", "M", "score:30", None, "T1-A2"),
        ("13", "NRB1", "m", "het", None, "T2-A01"),
        ("14", "NRB1", "M", "score:99", "requested euthanasia"),
        ("15", "NRB1", "F", "score:7", "f.d."),
        ("16", "HOP3", "M", "score:50"),
    )
    write_table(tmp_path, "roster", roster)
    return str(tmp_path)


def test_search_by_message_does_not_require_requests_table(spark, source):
    matches = searches.tag_search(spark, source, message="t12 and 15, not 1")
    assert bag(matches.select("row_id")) == bag([(1,), (5,)])
    cagemates = searches.cagemates(spark, source, message="t12")
    assert bag(cagemates.select("row_id", "requested")) == bag(
        [(1, True), (3, False), (4, False)]
    )


def test_select_cohort_filters_and_sorts_by_derived_columns(spark, source):
    cohort = searches.select_cohort(
        spark,
        source,
        within=["working", "male"],
        where="cage LIKE 'NRB%'",
        preset="with_wells",
        extra=["mutation_score"],
        order=["mutation_score"],
        descending=True,
    )
    actual = cohort.select("position", "mutation_score").collect()
    assert actual == [("A2", 30.0), ("A10", 2.5), ("A1", None)]


def test_single_plate_pick_list_sorts_by_numeric_well_column(spark, source):
    picks = plates.plate_pick_list(spark, source, plate_ids=["T1"])
    assert bag(picks.select("pick_no", "tag_label")) == bag([(1, "tt12"), (2, "t12")])
