"""Tests for batch slicing, hashing, grouped maps and tiled joins."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from cagebook.llm.batches import (
    MAX_SLICE_BYTES,
    MAX_SLICE_ROWS,
    map_groups,
    iter_slices,
)
from cagebook.llm.hashing import hash_longs, hash_spans
from cagebook.llm.tiles import tile_probe_join, tile_self_join
from tests.by_hand import group_by
from tests.helpers import bag, collect_dicts


def test_slices_cover_batch_within_size_limits():
    texts = pa.array(
        [None, "x" * 3 * MAX_SLICE_BYTES, *[""] * 40_000, *["y" * 1000] * 5000]
    )
    slices = list(iter_slices(texts))
    assert [n for part in slices for n in range(part.start, part.stop)] == list(
        range(len(texts))
    )
    assert max(len(texts[part]) for part in slices) <= MAX_SLICE_ROWS
    assert (
        max(len("".join(texts[part].to_pylist()[1:])) for part in slices)
        <= MAX_SLICE_BYTES
    )
    assert list(iter_slices(texts[:0])) == []


def test_hash_longs_matches_spark_xxhash64(spark):
    df = spark.range(-5, 5).select("id", xxhash64("id").alias("other"))
    table = df.withColumn("both", xxhash64("id", "other")).toArrow()
    actual = hash_longs(table["id"].to_numpy(), table["other"].to_numpy())
    assert actual.tolist() == table["both"].to_pylist()


@given(st.lists(st.text("a\0", max_size=70).map(str.encode), min_size=1))
def test_span_hashes_are_equal_only_for_equal_spans(spans):
    ends = np.cumsum([len(span) for span in spans])
    hashes = hash_spans(b"".join(spans), ends - [len(span) for span in spans], ends)
    assert len(set(zip(spans, hashes))) == len(set(spans)) == len(set(hashes))


def test_map_groups_never_splits_group_across_calls(spark):
    def count_by_group(table):
        yield table.group_by("group").aggregate([("id", "count")])

    counts_df = map_groups(
        spark.range(900_000),
        col("id") % 1000,
        count_by_group,
        "group long, id_count long",
    )
    assert bag(counts_df) == bag((group, 900) for group in range(1000))


def test_self_join_splits_skewed_bucket_into_small_tiles_covering_all_pairs(spark):
    df = spark.range(201).select("id", (col("id") < 200).alias("is_hot"))
    tiles = group_by(
        collect_dicts(tile_self_join(df, ["is_hot"], "id", 20)), "tile"
    ).values()
    pairs = {
        pair
        for tile in tiles
        for pair in combinations(sorted(row["id"] for row in tile), 2)
    }
    assert pairs == set(combinations(range(200), 2))
    assert max(map(len, tiles)) < 80


def test_probe_join_pairs_probe_with_each_matching_target_once(spark):
    probes, targets = (
        spark.range(n).withColumn("odd", col("id") % 2) for n in (50, 90)
    )
    tiles = group_by(
        collect_dicts(tile_probe_join(probes, targets, ["odd"], "id", 10)), "tile"
    ).values()
    sides = [group_by(tile, "is_probe") for tile in tiles]
    pair_counts = Counter(
        (a["id"], b["id"]) for side in sides for a in side[True] for b in side[False]
    )
    assert pair_counts == Counter(
        (a, b) for a in range(50) for b in range(a % 2, 90, 2)
    )
