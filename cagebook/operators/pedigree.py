"""Pedigree graph operations. Pedigrees can be of any depth, and typos can introduce cycles."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    struct,
    when,
    xxhash64,
)

from cagebook.operators.cleaning import explode_parent_tags
from cagebook.operators.graphs import (
    find_connected_components,
    compute_topological_levels,
    find_reachable,
)
from cagebook.operators.joins import (
    semi_join,
    skew_join,
    union_by_name,
    with_group_totals,
    with_match_flag,
)
from cagebook.operators.spreading import spread
from cagebook.sinks.scratch import materialize, temporary_tables


class Pedigree(NamedTuple):
    """A graph of ``animals``, keyed by ``tag_clean``, and their ``child`` to ``parent`` ``links``."""

    animals: DataFrame
    links: DataFrame


def build_pedigree(records: DataFrame, **flags: Column) -> Pedigree:
    """Link every tagged animal to all other animals listed as a parent in any of its rows.

    Each of ``flags`` becomes a column that is true if the condition holds for any of those rows.
    """
    flag_aggs = [bool_or(condition).alias(name) for name, condition in flags.items()]
    animals = materialize(
        records.groupBy("tag_clean").agg(count("*").alias("rows"), *flag_aggs)
    )
    animals = animals.dropna(subset=["tag_clean"])
    children = records.select(col("tag_clean").alias("child"), "father", "mother")
    raw_links = explode_parent_tags(children, "parent", "father", "mother").select(
        "child", "parent"
    )
    return Pedigree(
        animals,
        filter_valid_links(spread(raw_links, "child", "parent").distinct(), animals),
    )


def select_pedigree_records(
    records: DataFrame, condition: Column, flag_col: str
) -> DataFrame:
    """Return all rows of animals that have a row matching ``condition`` or are listed as a parent.

    These are enough to trace the matching animals' ancestry, and most of a colony never breeds.
    The result has the tag, the parents, and the value of ``condition`` in ``flag_col``.
    """
    flagged = records.select("tag_clean", "father", "mother", condition.alias(flag_col))
    parent_values = flagged.select(
        explode(array("father", "mother")).alias("cell")
    ).distinct()
    required_tags = union_by_name(
        explode_parent_tags(parent_values, "tag_clean", "cell"),
        flagged.filter(flag_col),
    )
    return materialize(semi_join(flagged, required_tags.select("tag_clean")))


def filter_valid_links(links: DataFrame, animals: DataFrame) -> DataFrame:
    """Drop self-loops and links whose parent is not in ``animals``."""
    known_tags = animals.select(col("tag_clean").alias("parent"))
    non_self_links = links.filter(col("child") != col("parent"))
    return materialize(skew_join(non_self_links, known_tags, ["parent"], "semi"))


def _filter_links_to_parents(links: DataFrame, *extra_tags: DataFrame) -> DataFrame:
    """Keep the links whose child is one of the few animals with offspring, or in ``extra_tags``."""
    children = (tags.toDF("child") for tags in (links.select("parent"), *extra_tags))
    return semi_join(links, union_by_name(*children))


def _propagate_to_children(reached: DataFrame, links: DataFrame) -> DataFrame:
    """Extend a traversal by one step, from each reached parent to all its children."""
    children = skew_join(links, reached.withColumnRenamed("node", "parent"), ["parent"])
    return children.withColumns({"node": col("child"), "steps": col("steps") + 1})


def compute_parent_levels(links: DataFrame, *extra_tags: DataFrame) -> DataFrame:
    """Compute the generation ``level`` of each ``node`` that has offspring or is in ``extra_tags``.

    Nodes in or downstream of a cycle are omitted.
    """
    nodes = union_by_name(
        *(tags.toDF("node") for tags in (links.select("parent"), *extra_tags))
    )
    with temporary_tables() as materialize_temp:
        nodes = materialize_temp(nodes.distinct())
        edges = materialize_temp(
            skew_join(links, nodes.toDF("child"), ["child"], "semi")
        )
        return compute_topological_levels(nodes, edges.select("parent", "child"))


def compute_generations(pedigree: Pedigree) -> DataFrame:
    """Compute each animal's number of ``parents`` and ``generation`` (longest path to a founder).

    The ``generation`` is null for an animal in or downstream of a cycle. Only animals with
    offspring are topologically sorted; all others are derived from their parents' levels.
    """
    animals, links = pedigree
    levels = compute_parent_levels(links)
    links_with_levels = skew_join(
        links, levels.withColumnRenamed("node", "parent"), ["parent"], "left"
    )
    candidate_levels = union_by_name(
        links_with_levels.selectExpr("child AS tag_clean", "level + 1 AS level"),
        animals.selectExpr("tag_clean", "0L AS level"),
    )
    has_acyclic_ancestry = count("level") == count("*")
    return (
        spread(candidate_levels, "tag_clean")
        .groupBy("tag_clean")
        .agg(
            (count("*") - 1).alias("parents"),
            when(has_acyclic_ancestry, F.max("level")).alias("generation"),
        )
    )


def include_ancestors(animals: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct ``tag_clean`` of the given animals and all their ancestors."""
    seeds = animals.select("tag_clean").toDF("node")
    reached = find_reachable(
        seeds, _filter_links_to_parents(links, seeds).select("child", "parent")
    )
    return reached.select("node").toDF("tag_clean")


def find_ancestor_pairs(animals: DataFrame, links: DataFrame) -> DataFrame:
    """Pair each animal with every ``ancestor`` and the minimum ``steps`` to it (0 for itself)."""
    seeds = animals.select("tag_clean", col("tag_clean").alias("node"))
    parent_edges = _filter_links_to_parents(links, seeds.select("node")).select(
        "child", "parent"
    )
    return find_reachable(seeds, parent_edges, ["tag_clean"]).withColumnRenamed(
        "node", "ancestor"
    )


def summarize_ancestry(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Count each animal's ``ancestors`` and the ``founders`` among them, and find the ``depth``."""
    is_ancestor = col("steps") > 0
    return (
        with_match_flag(
            pairs, links.select(col("child").alias("ancestor")), "has_parents"
        )
        .groupBy("tag_clean")
        .agg(
            count_if(is_ancestor).alias("ancestors"),
            count_if(is_ancestor & ~col("has_parents")).alias("founders"),
            F.max("steps").alias("depth"),
        )
    )


def find_descendants(animals: DataFrame, links: DataFrame) -> DataFrame:
    """Return the given animals and their descendants, each with the ``nearest`` given animal.

    Ties are broken by the smallest tag.
    """
    seeds = animals.select("tag_clean", "tag_clean").toDF("node", "nearest")
    reached = find_reachable(
        seeds, _filter_links_to_parents(links).select("parent", "child")
    )
    distance_and_seed = struct(col("steps").alias("steps_away"), "nearest")
    return (
        union_by_name(reached, _propagate_to_children(reached, links))
        .groupBy(col("node").alias("tag_clean"))
        .agg(F.min(distance_and_seed).alias("shortest"))
        .select("tag_clean", "shortest.*")
    )


def families(pedigree: Pedigree) -> DataFrame:
    """Return each animal's ``family`` and ``family_size``.

    A family is a connected component of the pedigree, identified by its smallest tag.
    """
    animals, links = pedigree
    # Seeding each animal's label with a parent groups whole litters before the first iteration.
    min_parents = links.groupBy(col("child").alias("node")).agg(
        F.min("parent").alias("parent")
    )
    initial_labels = (
        animals.select(col("tag_clean").alias("node"))
        .join(min_parents, "node", "left")
        .select("node", coalesce("parent", "node").alias("label"))
    )
    components = materialize(
        find_connected_components(
            links.select("child", "parent").toDF("a", "b"), initial_labels
        )
    )
    return with_group_totals(
        components,
        ["label"],
        spread_by=xxhash64("node"),
        family=F.min("node"),
        family_size=count("*"),
    ).select(col("node").alias("tag_clean"), "family", "family_size")
