"""Exact top-k inner-product search by columnar branch and bound.

Spark pairs every block of queries with every block of vectors. Each task stores its vectors in
dimension-major order and accumulates a query's scores one block of dimensions at a time. The
remaining dimensions contribute at most the product of the two suffix norms (Cauchy-Schwarz), so
after each block, vectors that cannot reach the k-th best score are pruned and the rest compacted.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from cagebook.functions.text import ColumnOrName
from cagebook.sinks.scratch import materialize

_HITS_SCHEMA = "query_id bigint, query_hash bigint, vec_id bigint, score bigint"
# Below this squared norm, inner products and their partial sums cannot overflow int64.
_MAX_SQUARED_NORM = 9.2e18
# Bounds are doubles, so widen them by this fraction of the largest possible score, which is far
# above their rounding error.
_ROUNDING_TOLERANCE = 1e-9


def quantize(vector: ColumnOrName, scale: int = 1024) -> Column:
    """Map each component to ``floor(scale * x)``, or null if it is non-finite or overflows."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    *,
    skip_own: bool = True,
    block_rows: int = 8192,
    block_dimensions: int = 16,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as query_id, rank, vec_id and score.

    Both inputs need ``vec_id`` and ``vector``, an integer array; other columns are ignored. Ties
    are broken by the smaller id. With ``skip_own``, vectors with the query's own id are excluded.

    A row is skipped if its id, its vector or any component is null, or if the squared norm
    overflows int64. Shorter vectors are zero-padded. Duplicate vectors are ranked separately,
    while duplicate queries are deduplicated. If either input is empty, so is the result.
    """
    queries = materialize(_filter_valid_vectors(queries).distinct())
    # Duplicates hash to the same block, and a result can hold at most k of them, so cap the copies.
    copies = explode(sequence(lit(1), least("count", lit(k))))
    vectors = (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id", "vector")
        .count()
        .withColumn("count", copies)
    )
    vectors = materialize(vectors.drop("count"))
    num_query_blocks, num_vector_blocks = (
        max(1, ceil(side.count() / block_rows)) for side in (queries, vectors)
    )

    def assign_tiles(
        df: DataFrame,
        own_col: str,
        num_own_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        own_block = pmod(F.hash("vec_id", "vector"), lit(num_own_blocks))
        other_block = explode(sequence(lit(0), lit(num_other_blocks - 1)))
        return df.select("*", own_block.alias(own_col), other_block.alias(other_col))

    queries = queries.select("*", xxhash64("vector").alias("query_hash"))
    tile_cols = ["query_block", "vector_block"]
    tiled_queries = assign_tiles(
        queries, "query_block", num_query_blocks, "vector_block", num_vector_blocks
    )
    tiled_vectors = assign_tiles(
        vectors, "vector_block", num_vector_blocks, "query_block", num_query_blocks
    )
    search = partial(_search_tile, k=k, skip_own=skip_own, step=block_dimensions)
    hits = (
        tiled_queries.groupBy(tile_cols)
        .cogroup(tiled_vectors.groupBy(tile_cols))
        .applyInArrow(lambda left, right: search(left, right), _HITS_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    return hits.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("vector").cast("array<bigint>")
    squared_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return df.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    ).select(col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"))


def _search_tile(
    queries: pa.Table, vectors: pa.Table, k: int, skip_own: bool, step: int
) -> pa.Table:
    lengths = [
        pc.max(pc.list_value_length(side["vector"])).as_py()
        for side in (queries, vectors)
    ]
    dimensions = max(length or 1 for length in lengths)
    ids = vectors["vec_id"].to_numpy()
    matrix = _to_dimension_major(vectors["vector"], dimensions)
    suffix_norms = compute_suffix_norms(matrix, step)

    hits = [np.empty((4, 0), np.int64)]
    for query_id, query_hash, query in zip(
        queries["vec_id"].to_numpy(),
        queries["query_hash"].to_numpy(),
        _to_dimension_major(queries["vector"], dimensions).T,
    ):
        eligible = np.flatnonzero(ids != query_id) if skip_own else np.arange(len(ids))
        candidates, scores = score_with_pruning(
            query, matrix, suffix_norms, eligible, k, step
        )
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        hits.append(
            np.broadcast_arrays(
                query_id, query_hash, ids[candidates[top_k]], scores[top_k]
            )
        )
    return pa.table(
        list(np.hstack(hits)), ["query_id", "query_hash", "vec_id", "score"]
    )


def _to_dimension_major(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a zero-padded matrix with one row per dimension and one column per vector."""
    is_present = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix = np.zeros((dimensions, len(vectors)), np.int64)
    matrix.T[is_present] = pc.list_flatten(vectors).to_numpy()
    return matrix


def compute_suffix_norms(matrix: np.ndarray, step: int) -> np.ndarray:
    """For each block of dimensions, return each vector's L2 norm over that and all later blocks."""
    squared_norms = np.add.reduceat(
        np.square(matrix, dtype=float), np.arange(0, len(matrix), step)
    )
    return np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def score_with_pruning(
    query: np.ndarray,
    matrix: np.ndarray,
    suffix_norms: np.ndarray,
    candidates: np.ndarray,
    k: int,
    step: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``candidates`` (column indices) not pruned from the top k, and their scores."""
    query_suffix_norms = compute_suffix_norms(query, step)
    tolerance = (
        _ROUNDING_TOLERANCE * query_suffix_norms[0] * suffix_norms[0].max(initial=0)
    )
    scores = np.zeros(len(candidates), np.int64)
    threshold = -np.inf
    for block, start in enumerate(range(0, len(query), step)):
        if block and len(candidates) > k:
            # Fully scoring the current top k gives a lower bound on the k-th best score.
            top_k = np.argpartition(scores, -k)[-k:]
            full_scores = (
                scores[top_k] + query[start:] @ matrix[start:, candidates[top_k]]
            )
            threshold = max(threshold, full_scores.min())
            upper_bounds = (
                scores + query_suffix_norms[block] * suffix_norms[block, candidates]
            )
            is_viable = upper_bounds + tolerance >= threshold
            candidates = candidates[is_viable]
            scores = scores[is_viable]
        scores += query[start : start + step] @ matrix[start : start + step].take(
            candidates, axis=1
        )
    return candidates, scores
