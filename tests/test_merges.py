"""Tests for incremental merges into the stored roster across multiple runs."""

from datetime import UTC, datetime

import pytest

from cagebook.operators.merging import get_current_roster
from cagebook.plans.merges import apply_roster_edits, merge_plate_rows
from tests.helpers import (
    NO_BROADCAST,
    bag,
    executed_stages,
    make_numbered_rows,
    read_report,
    write_table,
)


def edit(edit_id: int, row_id: int, day: int, cage: str | None) -> dict:
    """Build an edit that sets a roster row's cage, or deletes the row if `cage` is None."""
    edited_at = datetime(2022, 1, day, tzinfo=UTC)
    metadata = {"edit_id": edit_id, "edited_at": edited_at, "synced_at": edited_at}
    return metadata | {"row_id": row_id, "deleted": cage is None, "cage": cage}


def test_late_arriving_edits_apply_only_if_newer(spark, tmp_path, out):
    def apply_edits():
        roster = apply_roster_edits(spark, str(tmp_path), out).select(
            "row_id", "cage", "ear"
        )
        counts = read_report(out.path("211215-edit_counts"))
        return bag(roster), {line["action"]: int(line["lines"]) for line in counts}

    write_table(
        tmp_path,
        "roster",
        make_numbered_rows("cage ear", ("A", "L"), ("A", "R"), ("A", "LR")),
    )
    initial_edits = [
        edit(1, 1, 5, "B"),
        edit(2, 2, 5, None),
        edit(3, 3, 5, None),
        edit(4, 9, 5, "C"),
    ]
    write_table(tmp_path, "roster_edits", initial_edits, part=0)
    assert apply_edits() == (
        bag([(1, "B", "L"), (9, "C", None)]),
        {"updated": 1, "deleted": 2, "inserted": 1},
    )

    late_edits = [edit(5, 1, 4, "D"), edit(6, 2, 4, "D"), edit(7, 3, 5, "E")]
    write_table(tmp_path, "roster_edits", late_edits, part=1)
    expected = bag([(1, "B", "L"), (3, "E", "LR"), (9, "C", None)])
    assert apply_edits() == (expected, {"inserted": 1})
    assert apply_edits() == (expected, {})


def test_merge_is_idempotent(spark, tmp_path, out):
    write_table(
        tmp_path,
        "roster",
        make_numbered_rows("tag genotype notes", ("1", "het", "kept"), ("2",)),
    )
    samples = make_numbered_rows(
        "source_file plate_id well_row well_col tag genotype parents",
        ("p", "T1", "A", "1", "t1", "hom"),
        ("p", "T1", "B", "1", "3", "wt", "1x2"),
        ("p", "T1", "C", "1", "water"),
    )
    write_table(tmp_path, "plate_samples", samples)

    first_actions = bag(merge_plate_rows(spark, str(tmp_path), out).select("action"))
    second_actions = bag(merge_plate_rows(spark, str(tmp_path), out).select("action"))

    assert first_actions == bag([("updated",), ("unchanged",), ("inserted",)])
    assert second_actions == {("unchanged",): 3}
    stored = get_current_roster(
        out.stored(spark, "roster_ledger", "row_id").read()
    ).sort("row_id")
    assert stored.select("tag", "genotype", "plate", "father", "notes").collect() == [
        ("1", "het", "T1-A01", None, "kept"),
        ("2", None, None, None, None),
        ("3", "wt", "T1-B01", "1", None),
    ]


def test_stored_roster_is_scanned_once_for_merge_and_once_for_result(
    spark, tmp_path, out, configured
):
    roster_rows = make_numbered_rows("tag", *((str(n),) for n in range(2000)))
    write_table(tmp_path, "roster", roster_rows)
    samples = make_numbered_rows(
        "source_file tag genotype", ("p", "t7", "hom"), ("p", "9000", "wt")
    )
    write_table(tmp_path, "plate_samples", samples)
    with configured(NO_BROADCAST), executed_stages(spark) as stages:
        assert (
            bag(merge_plate_rows(spark, str(tmp_path), out)).total()
            == len(roster_rows) + 1
        )
    # The third scan is the initial load of the stored roster.
    assert sum(stage.rows_read for stage in stages) // len(roster_rows) == 3


def test_merge_handles_missing_and_duplicate_keys(spark, tmp_path, out):
    roster_rows = make_numbered_rows(
        "tag genotype", ("1", None), ("t1", "het"), (None, None), ("", None), ("2",)
    )
    write_table(tmp_path, "roster", [*roster_rows, roster_rows[0]])
    samples = make_numbered_rows(
        "tag genotype", ("1", "wt"), (" 1", "hom"), (None, "wt"), ("3", None)
    )
    write_table(
        tmp_path, "plate_samples", [*samples, samples[3], {"row_id": 2, "tag": "4"}]
    )
    merged = merge_plate_rows(spark, str(tmp_path), out)
    assert bag(
        merged.select("roster_row_id", "sample_row_id", "action", "genotype")
    ) == {
        (1, 2, "updated", "hom"): 2,
        (2, 2, "unchanged", "het"): 1,
        (3, None, "unchanged", None): 1,
        (4, None, "unchanged", None): 1,
        (5, None, "unchanged", None): 1,
        (None, 2, "inserted", None): 1,
        (None, 4, "inserted", None): 1,
    }


@pytest.mark.parametrize(
    ("empty", "action"), [("roster", "inserted"), ("plate_samples", "unchanged")]
)
def test_merge_handles_empty_table(spark, tmp_path, out, empty, action):
    for name in ("roster", "plate_samples"):
        write_table(
            tmp_path, name, [] if name == empty else make_numbered_rows("tag", ("1",))
        )
    merged = merge_plate_rows(spark, str(tmp_path), out)
    assert bag(merged.select("tag", "action")) == {("1", action): 1}
