"""Join-based iterative graph algorithms that materialize results to truncate the query plan."""

import sys
from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from cagebook.operators.joins import skew_join, union_by_name
from cagebook.sinks.scratch import materialize, release_materialized

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hops between materializations. Higher values mean fewer writes, but more intermediate rows and
# more wasted hops in the last round.
HOPS_PER_ROUND = 6


def _expand_frontier(
    rows: DataFrame, transitions: DataFrame, expand_condition: str, **updates: str
) -> DataFrame:
    """Return every row and, if it meets ``expand_condition``, an updated copy per outgoing edge.

    Copies are flagged ``has_moved``. ``transitions`` holds the edges ``(_from, _to)`` plus a row
    with a null ``_to`` for every node. This allows an inner join, which can split skew on either
    side: a node with very many edges as well as one with many rows.
    """
    # See skew_join for why the condition also compares hashes.
    join_condition = f"node = _from AND hash(node) = hash(_from) AND (_to IS NULL OR {expand_condition})"
    all_updates = updates | {"node": "_to"}
    exprs = {name: name for name in rows.columns} | {"has_moved": "_to IS NOT NULL"}
    exprs |= {
        name: f"if(_to IS NULL, {name}, {expr})" for name, expr in all_updates.items()
    }
    return rows.join(transitions, F.expr(join_condition)).selectExpr(
        *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def find_reachable(
    seeds: DataFrame, edges: DataFrame, search_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each ``node`` reachable from the seeds via ``edges`` (from, to), with minimum ``steps``.

    Seeds with the same ``search_keys`` share one breadth-first search. Other columns are copied
    from the nearest seed, with ties going to the smallest values. Only the frontier is expanded,
    and only newly visited nodes are materialized.
    """
    keys = [*search_keys, "node"]
    payload_columns = [name for name in seeds.columns if name not in keys]
    nearest_aggs = [F.min("steps").alias("steps")]
    nearest_aggs += [
        F.min(struct("steps", *payload_columns))[name].alias(name)
        for name in payload_columns
    ]
    transitions = materialize(edges.toDF("node", "_to"))
    visited = []
    # Each frontier feeds both the next hop and the result. Dropping nulls up front leaves the join
    # no null filter to add, so both uses have the same plan and Spark computes it once.
    valid_edges = transitions.filter("node IS NOT NULL AND _to IS NOT NULL").hint(
        "merge"
    )
    hop_updates = {"node": col("_to"), "steps": col("steps") + 1}
    reached = seeds.withColumn("steps", lit(0).cast("bigint"))
    for depth in count(0, HOPS_PER_ROUND):
        frontiers = [reached.filter("node IS NOT NULL")]
        for _ in range(HOPS_PER_ROUND):
            expanded = skew_join(frontiers[-1], valid_edges, ["node"]).withColumns(
                hop_updates
            )
            frontiers.append(expanded.groupBy(keys).agg(*nearest_aggs))
        reached = union_by_name(*frontiers).groupBy(keys).agg(*nearest_aggs)
        visited.append(
            materialize(
                reached.join(union_by_name(*visited), keys, "anti")
                if visited
                else reached
            )
        )
        reached = visited[-1].filter(col("steps") == depth + HOPS_PER_ROUND)
        if reached.isEmpty():
            release_materialized(transitions)
            return union_by_name(*visited)


def compute_topological_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``level``: the longest path to it along ``edges`` (from, to).

    As in Kahn's algorithm, a node is expanded only after all its incoming edges are processed, so
    each edge is traversed once. Nodes on or downstream of a cycle never resolve and are omitted.
    """
    transitions = union_by_name(
        edges.toDF("_from", "_to"), nodes.toDF("_from").distinct()
    )
    transitions = transitions.withColumn("_end", coalesce("_to", "_from"))
    in_degrees = transitions.groupBy("_end").agg(F.count("_to").alias("_edges_in"))
    transitions = materialize(skew_join(transitions, in_degrees, ["_end"]).drop("_end"))
    resolved = []
    state = transitions.filter("_edges_in = 0").selectExpr(
        "_from AS node",
        "0L AS level",
        "0L AS arrived",
        "0L AS due",
        "true AS has_moved",
    )
    is_ready = col("arrived") == col("due")
    merge_aggs = [F.max(name).alias(name) for name in ("level", "due", "has_moved")]
    merge_aggs.append(F.sum("arrived").alias("arrived"))
    hop_updates = {"level": "level + 1", "arrived": "1", "due": "_edges_in"}
    while True:
        for _ in range(HOPS_PER_ROUND):
            expanded = _expand_frontier(
                state, transitions, "(has_moved AND arrived = due)", **hop_updates
            )
            state = expanded.groupBy("node").agg(*merge_aggs)
        state = materialize(state)
        is_resolved = is_ready & ~col("has_moved")
        resolved.append(state.filter(is_resolved).select("node", "level"))
        if state.filter(is_ready & col("has_moved")).isEmpty():
            release_materialized(transitions)
            return union_by_name(*resolved)
        state = state.filter(~is_resolved)
        prev_transitions = transitions
        transitions = materialize(
            skew_join(
                prev_transitions, resolved[-1].toDF("_from", "level"), ["_from"], "anti"
            )
        )
        release_materialized(prev_transitions)


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Map each ``node`` in edges ``(a, b)`` to its ``label``, dropping self-loops and duplicates."""
    for endpoint in ("a", "b"):
        labelled = skew_join(
            edges.withColumnRenamed(endpoint, "node"), labels, ["node"]
        )
        edges = labelled.withColumnRenamed("label", endpoint).drop("node")
    return (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def find_connected_components(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge labels until each connected component has a single, unique label.

    Nodes are strings or longs. ``labels`` gives each ``node`` an initial ``label``, which must be
    the node itself or a node connected to it.

    Each iteration maps every label to the one with the lowest seeded hash among its neighbours and
    any other labels connected to it within a batch of edges. This contracts any graph by a constant
    factor, so even a long chain converges in a logarithmic number of iterations.
    """
    label_maps = [materialize(labels)]
    for seed in count():
        stale_edges = [edges] if seed else []
        edges = materialize(_contract_edges(edges, label_maps[-1]))
        release_materialized(*stale_edges)
        if edges.isEmpty():
            break
        label_maps.append(materialize(_choose_representatives(edges, seed)))

    components = label_maps.pop()
    for label_map in reversed(label_maps):
        merged_labels = components.select(
            col("node").alias("label"), col("label").alias("merged")
        )
        components = skew_join(label_map, merged_labels, ["label"], "left").select(
            "node", coalesce("merged", "label").alias("label")
        )
    return components


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col).alias(f"{node_col}_rank")

    ranked = edges.sortWithinPartitions("a").select(
        hash_rank("a"), "a", hash_rank("b"), "b"
    )
    node_type = edges.schema["a"].dataType.simpleString()
    candidates = ranked.mapInArrow(
        _find_batch_representatives, f"node {node_type}, label {node_type}"
    )
    return candidates.groupBy("node").agg(
        min_by("label", hash_rank("label")).alias("label")
    )


def _find_batch_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each edge batch, labelling nodes with their component's lowest-rank node."""
    parents = {}

    def find_root(node: tuple) -> tuple:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        parents.clear()
        for a_rank, a, b_rank, b in zip(*batch.to_pydict().values()):
            low_root, high_root = sorted(
                [find_root((a_rank, a)), find_root((b_rank, b))]
            )
            parents[high_root] = low_root
        nodes, labels = zip(*((node[1], find_root(node)[1]) for node in parents))
        yield pa.record_batch({"node": nodes, "label": labels})
