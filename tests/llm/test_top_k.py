"""Test branch-and-bound top-k search against brute-force scoring."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cagebook.llm.queries import nearest_vectors
from cagebook.llm.queries_sql import NEAREST_VECTORS
from cagebook.llm.top_k import (
    compute_suffix_norms,
    score_with_pruning,
    top_inner_products,
)
from tests.helpers import bag, collect_dicts
from tests.llm import by_hand
from tests.llm.helpers import add_colliding_columns


def table(
    rows, vector_col: str = "vector", element_type: pa.DataType = pa.int64()
) -> pa.Table:
    schema = pa.schema(
        {"vec_id": pa.int64(), vector_col: pa.list_(element_type), "score": pa.string()}
    )
    return add_colliding_columns(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
    )


def test_nearest_vectors_matches_reference_sql(spark, corpus, tmp_path):
    rows = [(row["vec_id"], row["embedding"]) for row in corpus["embeddings"]]
    for i, edge_value in enumerate(
        [None, float("nan"), float("inf"), -1e-9, 5.0], start=90
    ):
        rows.append((100 * i, [edge_value, *rows[0][1][1:]]))
    embeddings = table([*rows, (9900, None)], "embedding", pa.float32())
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    with duckdb.connect() as connection:
        expected = (
            connection.register("embeddings", embeddings)
            .sql(NEAREST_VECTORS)
            .fetchall()
        )
    assert bag(nearest_vectors(spark, str(tmp_path))) == bag(expected) != bag([])


def test_multiple_blocks_with_ties_duplicates_and_ragged_vectors(spark):
    rng = random.Random(5)
    rows = [
        (n, [rng.randint(-2, 2) for _ in range(rng.choice([0, 5, 9]))])
        for n in range(200)
    ]
    rows += (
        [(n, [2] * 9) for n in range(200, 300)]
        + rows[:20]
        + [(-1, [2**31, -(2**31) // 2, 1])]
    )
    invalid_rows = [(None, [9] * 9), (400, None), (401, [9, None]), (402, [2**40] * 9)]
    queries = rows[:300:7] + rows[-1:]
    result_df = top_inner_products(
        spark.createDataFrame(table(queries + queries[:3] + invalid_rows)),
        spark.createDataFrame(table(rows + invalid_rows)),
        block_rows=40,
        block_dimensions=2,
    )
    assert bag(result_df) == bag(by_hand.top_k(queries, rows, 10))


def test_pruning_drops_most_candidates_but_keeps_top_k():
    vectors = np.random.default_rng(1).integers(-100, 100, (64, 5000))
    query = vectors[:, 0]
    candidate_indices, scores = score_with_pruning(
        query, vectors, compute_suffix_norms(vectors, 8), np.arange(5000), 10, 8
    )
    assert (
        set(np.argsort(query @ vectors)[-10:]) <= set(candidate_indices)
        and len(candidate_indices) < 500
    )
    assert scores.tolist() == (query @ vectors[:, candidate_indices]).tolist()


def test_handles_fewer_than_k_vectors_and_empty_input(spark):
    vectors_df, empty_df = (
        spark.createDataFrame(table(rows)) for rows in ([(0, [1]), (1, [-3])], [])
    )
    assert bag(top_inner_products(vectors_df, vectors_df)) == bag(
        [(0, 1, 1, -3), (1, 1, 0, -3)]
    )
    assert bag(top_inner_products(vectors_df, vectors_df, 1, skip_own=False)) == bag(
        [(0, 1, 0, 1), (1, 1, 1, 9)]
    )
    assert (
        collect_dicts(top_inner_products(vectors_df, empty_df))
        == collect_dicts(top_inner_products(empty_df, vectors_df))
        == []
    )
