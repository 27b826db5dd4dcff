"""Tests that Bloom filter pruning keeps unmatched rows out of join shuffles."""

import pytest

from cagebook.operators import sifting
from cagebook.plans import merges
from tests.helpers import (
    NO_BROADCAST,
    bag,
    executed_stages,
    create_df,
    make_numbered_rows,
    rows_shuffled,
    write_table,
)

ROSTER_ROWS = make_numbered_rows("tag cage", *((str(n), "A") for n in range(2000)))


@pytest.mark.parametrize("keys", [0, 10, 3000])
def test_undersized_bloom_filter_preserves_rows_without_false_negatives(
    spark, monkeypatch, keys
):
    monkeypatch.setattr(sifting, "_MOST_BLOCKS", 3)
    rows = [(None,), (0,), *((n,) for n in range(5000))]
    keys_df = create_df(spark, "key bigint", rows[:keys])
    candidates, pruned = map(
        bag,
        sifting.split_by_bloom_filter(create_df(spark, "key bigint", rows), keys_df),
    )
    assert candidates + pruned == bag(rows)
    assert pruned and not pruned.keys() & set(rows[:keys])


def test_roster_rows_without_samples_are_not_shuffled(spark, tmp_path, out, configured):
    write_table(tmp_path, "roster", ROSTER_ROWS)
    samples = make_numbered_rows(
        "source_file tag genotype", ("p", "t7", "hom"), ("p", "9000", "wt")
    )
    write_table(tmp_path, "plate_samples", samples)
    with configured(NO_BROADCAST), executed_stages(spark) as stages:
        actions = bag(
            merges.merge_plate_rows(spark, str(tmp_path), out).select("action")
        )
    assert actions == {("unchanged",): 1999, ("updated",): 1, ("inserted",): 1}
    assert 0 < rows_shuffled(stages) < len(ROSTER_ROWS) / 4


def test_roster_rows_without_edits_are_not_shuffled(spark, tmp_path, out, configured):
    write_table(tmp_path, "roster", ROSTER_ROWS)
    edits = make_numbered_rows("edit_id edited_at deleted cage", (1, 0, False, "B"))
    write_table(tmp_path, "roster_edits", edits)
    with configured(NO_BROADCAST), executed_stages(spark) as stages:
        versions = bag(
            merges.roster_history(spark, str(tmp_path), out).select(
                "version_no", "cage"
            )
        )
    assert versions == {(1, "A"): 2000, (2, "B"): 1}
    assert 0 < rows_shuffled(stages) < len(ROSTER_ROWS) / 4
