"""Tests for source mixing: target volumes against the reference, and schedule invariants."""

from collections import Counter
from itertools import cycle

import pytest

from cagebook.llm.mixing import MixConfig, mix_documents, plan_mix
from cagebook.llm.queries import source_mix
from tests.by_hand import group_by
from tests.helpers import bag, collect_dicts, executed_plans
from tests.llm import by_hand
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    to_operator_input,
    generate_text,
    doc,
    documents,
    write_tables,
)

ROWS = [
    doc(n, generate_text(n, 5 + n % 40), source=["a", "a", "b", None, "z"][n % 5])
    for n in range(300)
]
RECIPE = MixConfig({"a": 1, "b": 5, None: 1}, volume=1.0, max_epochs=2, block_words=8)


@pytest.fixture(scope="module")
def schedule(spark) -> list[dict]:
    return collect_dicts(
        plan_mix(documents(spark, ROWS), RECIPE).schedule.sort("slot", "offset")
    )


def test_every_source_meets_its_target_volume(spark, corpus, tmp_path):
    rows = (
        corpus["documents"]
        + EDGE_CASE_DOCS
        + [doc(9100, "", source="é"), doc(9101, "x", source="Z")]
    )
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(by_hand.words(row["text"]))
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], cycle((3, 1, 2))))
    targets = by_hand.compute_target_volumes(sizes, weights, 1.5, 2)

    with executed_plans(spark) as plans:
        actual = collect_dicts(
            source_mix(spark, write_tables(tmp_path, documents=rows))
        )
    assert plans and not any("Python" in plan or "Arrow" in plan for plan in plans)
    assert bag((row["doc_id"], row["size"]) for row in actual) == bag(
        (row["doc_id"], len(by_hand.words(row["text"]))) for row in rows
    )
    for source, shares in group_by(actual, "source").items():
        assert sum(row["taken"] for row in shares) == pytest.approx(
            targets[source], abs=0.5
        )
        for row in shares:
            assert (
                row["source_size"] == sizes[source]
                and 0 <= row["taken"] <= 2 * row["size"]
            )
            assert row["target"] == pytest.approx(targets[source])


def test_slots_hold_fixed_size_blocks_from_single_source(schedule):
    slots = list(group_by(schedule, "slot").values())
    for segments in slots:
        assert len({segment["source"] for segment in segments}) == 1
        assert [segment["offset"] for segment in segments[1:]] == [
            segment["offset"] + segment["n_words"] for segment in segments[:-1]
        ]
    size_counts = Counter(
        sum(segment["n_words"] for segment in segments) for segments in slots
    )
    assert max(size_counts) == 8 and len(slots) - size_counts[8] <= 3


def test_every_schedule_prefix_preserves_source_proportions(schedule):
    slot_sources = [
        segments[0]["source"] for segments in group_by(schedule, "slot").values()
    ]
    totals = Counter(slot_sources)
    running_counts = Counter()
    assert totals.keys() == {"a", "b", None}
    for n, source in enumerate(slot_sources, start=1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - n * totals[name] / len(slot_sources)) < 4
            for name in totals
        )


def test_output_follows_schedule_regardless_of_input_order(spark, schedule):
    words_by_doc_epoch = Counter()
    for segment in schedule:
        words_by_doc_epoch[segment["doc_id"], segment["epoch"]] += segment["n_words"]
    expected = [
        ROWS[doc_id]
        for (doc_id, _), n_words in words_by_doc_epoch.items()
        if 2 * n_words >= len(ROWS[doc_id]["text"].split())
    ]
    mixed = collect_dicts(
        mix_documents(documents(spark, ROWS[::-1]).repartition(5), RECIPE)
    )
    assert mixed == to_operator_input(expected)

    ids_by_epoch = [
        [n for n, epoch in words_by_doc_epoch if epoch == e and n % 5 == 2]
        for e in (0, 1)
    ]
    assert (
        sorted(ids_by_epoch[0])
        == sorted(ids_by_epoch[1])
        != ids_by_epoch[0]
        != ids_by_epoch[1]
    )


@pytest.mark.parametrize(("volume", "n_taken"), [(0.6, 2), (0.625, 3), (0.65, 3)])
def test_document_at_target_boundary_is_never_split(spark, volume, n_taken):
    rows = [doc(n, generate_text(n, 10)) for n in range(4)]
    mixed = collect_dicts(
        mix_documents(documents(spark, rows), MixConfig(volume=volume))
    )
    assert len(mixed) == n_taken and bag(mixed) <= bag(to_operator_input(rows))


def test_mix_includes_every_non_blank_edge_case_row(spark):
    mixed_df = mix_documents(documents(spark, EDGE_CASE_DOCS), MixConfig(volume=9))
    assert bag(mixed_df) == bag(
        to_operator_input(
            row for row in EDGE_CASE_DOCS * 2 if by_hand.words(row["text"])
        )
    )


def test_empty_input_returns_empty_mix_and_negative_weight_raises(spark):
    assert [collect_dicts(df) for df in plan_mix(documents(spark, []), RECIPE)] == [
        [],
        [],
    ]
    with pytest.raises(ValueError, match="negative"):
        MixConfig(weights=[-1])
