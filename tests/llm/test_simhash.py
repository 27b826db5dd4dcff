"""Tests for SimHash fingerprints and connected components against brute-force references."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cagebook.llm.queries import simhash_components
from cagebook.llm.simhash import (
    HammingSearchConfig,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from cagebook.sinks.scratch import materialize
from tests.helpers import bag, collect_dicts, executed_plans, create_df
from tests.llm import by_hand
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    to_operator_input,
    generate_text,
    doc,
    documents,
    write_tables,
)

RING_CONFIGS = [
    HammingSearchConfig(),
    HammingSearchConfig(3, 4, 1),
    HammingSearchConfig(3, 8, 7),
    HammingSearchConfig(5, 7, 3),
    HammingSearchConfig(0, 1, 1),
]


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@settings(deadline=None)
@given(
    st.sampled_from(RING_CONFIGS), st.lists(st.integers(0, 63), min_size=5, unique=True)
)
def test_fingerprints_within_max_distance_share_a_blocking_key(
    search_config, bit_positions
):
    differing_bits = sum(
        1 << bit for bit in bit_positions[: search_config.max_distance]
    )
    assert any(not differing_bits & mask for _, mask in search_config.keys())


def test_default_config_has_32_bit_keys_and_too_few_segments_raises():
    assert [mask.bit_count() for _, mask in HammingSearchConfig().keys()] == [32] * 24
    with pytest.raises(ValueError, match="more segments"):
        HammingSearchConfig(max_distance=8)


@pytest.mark.parametrize("ring", [RING_CONFIGS[0], RING_CONFIGS[3]])
def test_small_tiles_preserve_connectivity_of_dense_clusters(spark, ring):
    rng, fingerprints = random.Random(3), set()
    for max_flips in (3, 5, 8, *[5] * 60):
        center = rng.getrandbits(64)
        for _ in range(250 if len(fingerprints) < 600 else 4):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips))
            )
            fingerprints.add((center ^ flip_mask) - 2**63)
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = set(bag(link_fingerprints(fingerprints_df, ring, block_rows=16)))

    assert all(distance(a, b) <= 16 for a, b in edges)
    actual = by_hand.find_connected_components(
        fingerprints, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    expected = by_hand.find_connected_components(
        fingerprints, lambda a, b: distance(a, b) <= ring.max_distance
    )
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


def test_keys_of_small_materialized_table_are_not_broadcast(spark):
    fingerprints_df = materialize(
        create_df(spark, "fingerprint bigint", [(0,), (1,), (-1,)])
    )
    with executed_plans(spark) as plans:
        assert bag(link_fingerprints(fingerprints_df, HammingSearchConfig())) == {
            (0, 1): 1
        }
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_job_matches_reference_on_chained_near_duplicates_and_edge_cases(
    spark, corpus, tmp_path
):
    sliding_window_docs = [
        doc(5000 + n, " ".join(generate_text(9, 700).split()[n : n + 600]))
        for n in range(100)
    ]
    rows = (
        corpus["documents"][:100]
        + sliding_window_docs
        + EDGE_CASE_DOCS
        + [doc(9100, "oNE"), doc(9101, "a B")]
    )
    fingerprints = [(row["doc_id"], by_hand.fingerprint(row["text"])) for row in rows]
    expected = []
    for component in by_hand.find_connected_components(
        {fp for _, fp in fingerprints}, lambda a, b: distance(a, b) <= 3
    ):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in component
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members]
    assert bag(
        simhash_components(spark, write_tables(tmp_path, documents=rows))
    ) == bag(expected)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(documents(spark, EDGE_CASE_DOCS))
    first_by_fingerprint = {
        by_hand.fingerprint(row["text"]): row for row in reversed(EDGE_CASE_DOCS)
    }
    assert bag(deduplicated_df) == bag(to_operator_input(first_by_fingerprint.values()))


def test_empty_input_returns_no_clusters(spark):
    assert collect_dicts(find_near_duplicates(documents(spark, []))) == []
