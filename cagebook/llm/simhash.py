"""Near-duplicate detection by SimHash fingerprints, with pigeonring filtering.

Split the 64 bits into m segments on a ring. If two fingerprints differ in at most d bits, there is
a start segment from which every chain of l consecutive segments differs in at most l * d / m bits
(Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018).

A prefix of that chain allows so few differences that most of its segments must be equal, so they
are used as shuffle keys. The rest of the chain is checked on candidate pairs that share a key, and
the full Hamming distance is computed only for the pairs that pass.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    posexplode,
    struct,
)

from cagebook.functions.text import ColumnOrName
from cagebook.llm import documents
from cagebook.llm.batches import to_utf8_bytes, map_groups, sliced_udf
from cagebook.llm.documents import KEY_COLUMNS
from cagebook.llm.tiles import tile_self_join
from cagebook.operators.graphs import find_connected_components
from cagebook.operators.joins import skew_join
from cagebook.sinks.scratch import materialize

SHINGLE_SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class HammingSearchConfig:
    """Search settings. Fingerprints match if their Hamming distance is at most ``max_distance``.

    The other two fields only affect performance. The first ``keyed_chain`` of the ``segments`` are
    used for shuffle keys. The defaults give 24 keys of 32 bits; a chain of 7 gives 56 keys of 40
    bits, which is worthwhile from about 10**11 distinct fingerprints.
    """

    max_distance: int = 3
    segments: int = 8
    keyed_chain: int = 5

    def __post_init__(self):
        if not (0 <= self.max_distance < self.segments <= 64):
            raise ValueError(
                "there must be more segments than differing bits, and at most 64"
            )
        if not 1 <= self.keyed_chain <= self.segments:
            raise ValueError("the keyed chain must have between one and all segments")

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def bits(self, start: int, offsets: Iterable[int]) -> int:
        """Return the bitmask of the segments at the given offsets from segment ``start``."""
        segment_ids = {(start + offset) % self.segments for offset in offsets}
        return sum(
            1 << bit for bit in range(64) if bit * self.segments // 64 in segment_ids
        )

    def keys(self) -> list[tuple[int, int]]:
        """Return (chain start, mask) pairs. Matching fingerprints agree under at least one mask."""
        offsets = range(self.keyed_chain)
        mismatch_patterns = [
            pattern
            for pattern in combinations(offsets, self.budget(self.keyed_chain))
            if all(
                n <= self.budget(offset + 1)
                for n, offset in enumerate(pattern, start=1)
            )
        ]
        return [
            (start, self.bits(start, set(offsets) - set(pattern)))
            for start in range(self.segments)
            for pattern in mismatch_patterns
        ]


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the text's XXH64 shingle hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle,
    and a text with no words hashes to zero.
    """
    return sliced_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: HammingSearchConfig = HammingSearchConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component, so matches are transitive.
    Null and empty texts have fingerprint zero, which is matched like any other, and long texts are
    not truncated. Duplicate rows are preserved. A row with a null id still connects other rows; a
    component with only null ids has a null ``component_id``. Other columns are ignored, and empty
    input gives an empty result.
    """
    members = _with_components(docs, shingle_words, ring)
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labeled = skew_join(members, min_ids.hint("merge"), ["component"])
    return labeled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: HammingSearchConfig = HammingSearchConfig(),
) -> DataFrame:
    """Keep one full row per ``find_near_duplicates`` component: the one with the smallest key."""
    members = _with_components(docs, shingle_words, ring)
    min_keys = (
        members.groupBy("component")
        .agg(F.min(struct(*KEY_COLUMNS)).alias("key"))
        .select("key.*")
    )
    return (
        documents.deduplicate_by_doc_key(docs)
        .join(min_keys, KEY_COLUMNS, "semi")
        .select("doc.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, ring: HammingSearchConfig, block_rows: int = 1024
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints, preserving the connected components.

    A cluster of near-duplicates has quadratically many matches, so each task reduces the ones it
    finds to a spanning forest, and a hot key is spread over many tasks.
    """
    masks = (
        np.array([mask for _, mask in ring.keys()], np.uint64).view(np.int64).tolist()
    )
    masked = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    keyed = fingerprints.select("fingerprint").distinct()
    keyed = keyed.select("fingerprint", posexplode(masked).alias("key_no", "key"))
    tiled = tile_self_join(keyed, ["key_no", "key"], "fingerprint", block_rows).drop(
        "key"
    )
    forests = map_groups(
        tiled, col("tile"), partial(_link_tiles, ring=ring), "a long, b long"
    )
    return forests.distinct()


def _with_components(
    docs: DataFrame, shingle_words: int, ring: HammingSearchConfig
) -> DataFrame:
    fingerprint_col = fingerprint(documents.text(), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", *documents.key(), fingerprint_col))
    edges = materialize(link_fingerprints(fingerprints, ring))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least("a", "b").alias("end")
    )
    labels = find_connected_components(
        edges, endpoints.groupBy("node").agg(F.min("end").alias("label"))
    )
    labels = materialize(labels.withColumnRenamed("node", "fingerprint"))
    return skew_join(fingerprints, labels, ["fingerprint"], "left").select(
        *fingerprints.columns, coalesce("label", "fingerprint").alias("component")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = np.zeros((len(texts), 8), np.uint8)
    for row, text in enumerate(to_utf8_bytes(texts)):
        words = text.lower().split()
        shingles = zip(
            *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
        )
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)
        )
        hash_bytes = np.fromiter(digests, "<u8").view(np.uint8).reshape(-1, 8)
        byte_counts = np.bincount(
            (hash_bytes + np.arange(0, 2048, 256)).ravel(), minlength=2048
        )
        bit_counts = byte_counts.reshape(8, 256) @ _BYTE_TO_BITS
        fingerprints[row] = np.packbits(
            2 * bit_counts > len(hash_bytes), bitorder="little"
        )
    return pa.array(fingerprints.view("<i8").ravel())


def _link_tiles(rows: pa.Table, ring: HammingSearchConfig) -> Iterator[pa.Table]:
    """Compare each row with the rows at offsets 1, 2, ... in its tile, vectorized across tiles."""
    tile_ids = rows["group"].to_numpy()
    signed = rows["fingerprint"].to_numpy()
    fingerprints = signed.view(np.uint64)
    key_indices = rows["key_no"].to_numpy()
    starts = [start for start, _ in ring.keys()]
    chain_filters = [
        (
            np.array([ring.bits(start, range(n)) for start in starts], np.uint64),
            ring.budget(n),
        )
        for n in range(1, ring.segments)
        if 0 < ring.budget(n) < ring.budget(n + 1)
    ]
    nodes, node_indices = np.unique(signed, return_inverse=True)
    parents = np.arange(len(nodes))

    active = np.arange(len(tile_ids))
    for offset in count(1):
        active = active[active + offset < len(tile_ids)]
        active = candidates = active[tile_ids[active] == tile_ids[active + offset]]
        if not len(candidates):
            break
        diff_bits = fingerprints[candidates] ^ fingerprints[candidates + offset]
        for masks, budget in chain_filters:
            is_viable = (
                np.bitwise_count(diff_bits & masks[key_indices[candidates]]) <= budget
            )
            candidates = candidates[is_viable]
            diff_bits = diff_bits[is_viable]
        candidates = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
        _union_components(
            parents, node_indices[candidates], node_indices[candidates + offset]
        )

    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    yield pa.table({"a": nodes[_find_roots(parents, non_roots)], "b": nodes[non_roots]})


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(parents[nodes], grandparents := parents[parents[nodes]]):
        parents[nodes] = grandparents
    return grandparents


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Attach each pair's larger root to the smaller one until every pair shares a root."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
