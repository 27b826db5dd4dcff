"""Tests for reconciling plate samples with the plate locations recorded in the roster."""

import pytest

from cagebook.plans.plates import reconcile_plates
from tests.helpers import (
    NO_BROADCAST,
    bag,
    executed_stages,
    make_numbered_rows,
    rows_shuffled,
    write_table,
)

SAMPLE_COLUMNS = "tag plate_id well_row well_col"


def test_unmatched_roster_rows_are_not_shuffled(spark, tmp_path, configured):
    roster_rows = make_numbered_rows(
        "tag plate", *((str(n), f"T{n}-A01") for n in range(2000))
    )
    write_table(tmp_path, "roster", roster_rows)
    write_table(
        tmp_path,
        "plate_samples",
        make_numbered_rows(SAMPLE_COLUMNS, ("t7", "T7", "A", "1"), ("9000",)),
    )
    with configured(NO_BROADCAST), executed_stages(spark) as stages:
        actual = bag(reconcile_plates(spark, str(tmp_path)))
    assert actual == bag([(1, "7", 1, "agrees"), (2, "9000", 0, "not_in_roster")])
    assert 0 < rows_shuffled(stages) < len(roster_rows) / 4


def test_missing_values_never_match_and_duplicate_rows_are_counted(spark, tmp_path):
    roster_rows = make_numbered_rows(
        "tag plate",
        ("1", "T1-A01"),
        ("t1", "T2-B2"),
        ("2", "T1"),
        ("3", None),
        (None, "T1-A01"),
    )
    samples = make_numbered_rows(
        SAMPLE_COLUMNS,
        ("1", "T2", "B", "02"),
        ("1", "T1", "B", "2"),
        ("2", "T1", None, None),
        ("3", None, None, None),
        (None, "T1", "A", "1"),
        ("", "T1", "A", "1"),
    )
    write_table(tmp_path, "roster", [*roster_rows, roster_rows[1]])
    write_table(
        tmp_path, "plate_samples", [*samples, samples[0], {"row_id": 1, "tag": "01"}]
    )
    assert bag(reconcile_plates(spark, str(tmp_path))) == {
        (1, "1", 3, "agrees"): 2,
        (1, "01", 0, "not_in_roster"): 1,
        (2, "1", 3, "differs"): 1,
        (3, "2", 1, "differs"): 1,
        (4, "3", 1, "unrecorded"): 1,
    }


@pytest.mark.parametrize(
    ("empty", "verdicts"),
    [("roster", [(1, "1", 0, "not_in_roster")]), ("plate_samples", [])],
)
def test_reconcile_handles_empty_table(spark, tmp_path, empty, verdicts):
    for name in ("roster", "plate_samples"):
        write_table(
            tmp_path, name, [] if name == empty else make_numbered_rows("tag", ("1",))
        )
    assert bag(reconcile_plates(spark, str(tmp_path))) == bag(verdicts)
