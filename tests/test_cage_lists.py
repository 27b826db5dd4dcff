"""Test that small cages are aggregated in one shuffle and large cages are deduplicated first."""

import pytest

from cagebook.operators import summaries
from cagebook.plans.cages import cage_summary
from tests.helpers import (
    bag,
    executed_stages,
    create_df,
    make_numbered_rows,
    rows_shuffled,
    write_table,
)

SMALL_CAGES = [(f"NRB{n // 4}", str(n), "FM"[n % 2]) for n in range(2000)]


def test_small_cages_are_shuffled_per_row_not_per_value(spark, tmp_path):
    write_table(tmp_path, "roster", make_numbered_rows("cage tag sex", *SMALL_CAGES))
    with executed_stages(spark) as stages:
        cages = bag(cage_summary(spark, str(tmp_path)))
    assert cages.total() == 500
    assert ("NRB1", 4, 0, 0.0, "F|M", "-", "4|5|6|7", "-", "-", "-", "-") in cages
    # Two shuffled records per row: its cage key for the count, then the row itself for the lists.
    assert rows_shuffled(stages) == 2 * len(SMALL_CAGES)


def test_no_task_receives_all_rows_of_a_large_cage(spark, tmp_path):
    large_cage_rows = [("HAT", str(n % 3), "F") for n in range(40_000)]
    write_table(
        tmp_path,
        "roster",
        make_numbered_rows("cage tag sex", *SMALL_CAGES, *large_cage_rows),
    )
    with executed_stages(spark) as stages:
        cages = bag(cage_summary(spark, str(tmp_path)))
    assert cages.total() == 501
    assert ("HAT", 40_000, 0, 0.0, "F", "-", "0|1|2", "-", "-", "-", "-") in cages
    assert stages[-1].rows_received < 1.5 * len(SMALL_CAGES)


@pytest.mark.parametrize("small_rows", [0, 2, 100])
def test_edge_case_rows_produce_same_lists_at_any_size_threshold(
    spark, tmp_path, monkeypatch, small_rows
):
    monkeypatch.setattr(summaries, "SMALL_ROWS_PER_SALT", small_rows)
    rows = make_numbered_rows(
        "cage tag sex ear dod dob",
        ("A", "9", "F", "1-2", " Disp", "8/15/21"),
        ("A", None, "-", None, None, "soon"),
        ("", "a|b", ""),
        (None, "5"),
        ("B", "6", "F", "L", "f.d."),
    )
    duplicate_id_row = {"row_id": 1, "cage": "A", "tag": "1", "sex": "M"}
    write_table(tmp_path, "roster", [*reversed(rows), rows[0], duplicate_id_row])
    assert bag(cage_summary(spark, str(tmp_path))) == {
        (
            "A",
            4,
            2,
            0.5,
            "F|M|-",
            "-|disp",
            "1|9|-",
            "-",
            "'1-2|-",
            "-",
            "-|2021-08-15",
        ): 1,
        ("", 1, 0, 0.0, "", "-", "a|b", "-", "-", "-", "-"): 1,
    }


def test_empty_roster_produces_no_cages(spark, tmp_path):
    write_table(tmp_path, "roster", [])
    assert not bag(cage_summary(spark, str(tmp_path)))


def test_small_group_optimization_matches_default_aggregation(spark, monkeypatch):
    monkeypatch.setattr(summaries, "SMALL_ROWS_PER_SALT", 50)
    rows = [
        (n, min(n // 3, 60), [None, "white"][n % 7 % 2], n % 5 or None)
        for n in range(300)
    ]
    edge_case_rows = [(300, None, "grey", 1), (301, 99, None, None)]
    df = create_df(
        spark,
        "row_id bigint, cage int, color string, weight int",
        rows + edge_case_rows,
    )
    aggregations = {
        "size": summaries.count_where(),
        "weighed": summaries.count_non_null("weight"),
        "mean": summaries.mean("weight"),
        "least": summaries.min_value("weight"),
        "most": summaries.max_value("color"),
        "first": summaries.first_non_null("weight"),
        "last": summaries.last_non_null("weight"),
        "colors": summaries.distinct_list("color"),
        "kinds": summaries.distinct_count("color"),
    }
    expected_df = summaries.summarize(df, ["cage"], **aggregations)
    actual_df = summaries.summarize(df, ["cage"], mostly_small=True, **aggregations)
    assert (actual_df.dtypes, bag(actual_df)) == (expected_df.dtypes, bag(expected_df))
