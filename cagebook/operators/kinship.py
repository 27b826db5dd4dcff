"""Kinship coefficients over pedigrees of any depth.

The recursive definition is expanded as in Meuwissen and Luo, "Computing inbreeding coefficients in
large populations" (1992). If t(a, j) is the expected genetic contribution of ancestor j to a, then

    kinship(a, b) = sum over common ancestors j of t(a, j) * t(b, j) * d(j) / 2

where d(j), the Mendelian sampling variance of j, is 1 minus half of each known parent's
self-kinship. An animal's t and d depend only on its parents' values, so they are computed once,
generation by generation, however many pairs descend from the animal. They are stored in one row
per animal, which is shuffled only for the generations in which that animal has offspring.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    explode,
    greatest,
    lit,
    map_concat,
    map_from_arrays,
    map_keys,
    map_values,
    map_zip_with,
    min_by,
    nullif,
    struct,
    transform,
    when,
    zip_with,
)

from cagebook.functions.reuse import built_once
from cagebook.functions.tags import first_parent_tag
from cagebook.operators.graphs import compute_topological_levels
from cagebook.operators.joins import skew_join, union_by_name
from cagebook.operators.pedigree import Pedigree
from cagebook.sinks.scratch import materialize, release_materialized, union_materialized

PAIR_COLUMNS = ["male", "female"]
_PARENT_COLUMNS = {"sire": "father", "dam": "mother"}
_GENE_COLUMN_TYPES = {"shares": "map<string, double>", "variations": "array<double>"}


def build_sire_dam_pedigree(records: DataFrame) -> Pedigree:
    """Build a pedigree using only the first father and mother in each animal's first row.

    The live tab takes precedence over the archive. Each link has an ``is_sire`` flag. Animals keep
    their listed ``sire`` and ``dam`` even if that parent has no record; self-references become null.
    """
    sort_key = struct(col("origin") != "live", "row_id")
    tag = col("tag_clean")
    animals = (
        records.filter(tag.isNotNull())
        .groupBy(tag)
        .agg(min_by(struct("father", "mother"), sort_key).alias("row"))
        .withColumns(
            {
                role: first_parent_tag(f"row.{column}")
                for role, column in _PARENT_COLUMNS.items()
            }
        )
        .select(tag, *(nullif(col(role), tag).alias(role) for role in _PARENT_COLUMNS))
    )
    known_tags = animals.select(tag.alias("parent"))
    return Pedigree(
        animals,
        skew_join(_extract_parent_links(animals), known_tags, ["parent"], "semi"),
    )


def compute_gene_contributions(animals: DataFrame, pedigree: Pedigree) -> DataFrame:
    """Compute the ancestors' ``shares`` (t) and ``variations`` (d) for each given ``tag_clean``.

    The pedigree must come from ``build_sire_dam_pedigree``. An animal counts as its own ancestor.
    Animals that are not in the pedigree, or are in or downstream of a cycle, are omitted.
    """
    members = _assign_generation_levels(animals, pedigree)
    max_child_levels = members.groupBy("level").agg(
        *(F.max(array_max(f"{role}_at")).alias(role) for role in _PARENT_COLUMNS)
    )
    generations, parent_tables = [], defaultdict(list)
    last_uses = {level: uses for level, *uses in max_child_levels.collect()}
    for level in sorted({0, *last_uses}):
        generation = members.filter(col("level") == level)
        for role in _PARENT_COLUMNS:
            if active_tables := [
                table for table, last_use in parent_tables[role] if last_use >= level
            ]:
                parents = union_materialized(*active_tables).filter(
                    array_contains(f"{role}_at", level)
                )
                generation = _join_genes(generation, parents, role)
            else:
                generation = generation.withColumns(
                    {
                        f"{role}_{name}": lit(None).cast(dtype)
                        for name, dtype in _GENE_COLUMN_TYPES.items()
                    }
                )
        passthrough_cols = ["tag_clean", "is_given", "sire_at", "dam_at"]
        generations.append(
            materialize(
                generation.select(*passthrough_cols, *_inherited_gene_columns())
            )
        )
        for role, last_use in zip(_PARENT_COLUMNS, last_uses.get(level, ())):
            parent_tables[role].append((generations[-1], last_use or 0))
    release_materialized(members)
    return (
        union_materialized(*generations)
        .filter("is_given")
        .select("tag_clean", *_GENE_COLUMN_TYPES)
    )


def with_kinship(pairs: DataFrame, pedigree: Pedigree) -> DataFrame:
    """Add the ``kinship`` coefficient of each row's ``male`` and ``female``.

    The pedigree must come from ``build_sire_dam_pedigree``. The coefficient is null if either
    animal is not in the pedigree, or is in or downstream of a cycle.
    """
    genes = compute_gene_contributions(
        pairs.select(explode(array(*PAIR_COLUMNS)).alias("tag_clean")), pedigree
    )
    joined = _join_genes(_join_genes(pairs, genes, "female"), genes, "male")
    # The male's ancestor keys come first and keep their order, so they align with male_variations.
    share_products = map_zip_with("male_shares", "female_shares", lambda _, a, b: a * b)
    other_cols = [name for name in pairs.columns if name not in PAIR_COLUMNS]
    kinship = _kinship_coefficient(map_values(share_products), "male_variations")
    return joined.select(*PAIR_COLUMNS, *other_cols, kinship.alias("kinship"))


def _extract_parent_links(animals: DataFrame, *extra_cols: str) -> DataFrame:
    parents = create_map(lit(True), "sire", lit(False), "dam")
    child = col("tag_clean").alias("child")
    links = animals.select(
        child, explode(parents).alias("is_sire", "parent"), *extra_cols
    )
    return links.dropna(subset=["parent"])


def _assign_generation_levels(requested: DataFrame, pedigree: Pedigree) -> DataFrame:
    """Assign a topological ``level`` to the animals that are requested or have offspring.

    Animals in or downstream of a cycle are omitted. ``sire_at`` and ``dam_at`` list the levels of
    an animal's offspring. A parent with no record gets a founder's level, but has no row and so
    contributes no genes.
    """
    flags = union_by_name(
        requested.selectExpr("tag_clean", "true AS is_given"),
        _extract_parent_links(pedigree.animals).selectExpr(
            "parent AS tag_clean", "true AS is_parent"
        ),
    )
    flags = flags.groupBy("tag_clean").agg(
        *(bool_or(flag).alias(flag) for flag in flags.columns[1:])
    )
    animals = materialize(pedigree.animals.join(flags.hint("merge"), "tag_clean"))
    edges = _extract_parent_links(animals.filter("is_parent")).select("parent", "child")
    levels = compute_topological_levels(
        _extract_parent_links(animals).select("parent"), edges
    )

    with_levels = animals
    for role in _PARENT_COLUMNS:
        with_levels = skew_join(
            with_levels,
            levels.toDF(role, f"{role}_level").hint("merge"),
            [role],
            "left",
        )
        with_levels = with_levels.filter(f"{role} IS NULL OR {role}_level IS NOT NULL")
    level = greatest("sire_level", "dam_level", lit(-1)) + 1
    with_levels = materialize(
        with_levels.select(
            "tag_clean", "is_given", *_PARENT_COLUMNS, level.alias("level")
        )
    )

    is_sire = col("is_sire")
    offspring = _extract_parent_links(with_levels, "level").groupBy(
        col("parent").alias("tag_clean")
    )
    offspring = offspring.agg(
        collect_set(when(is_sire, col("level"))).alias("sire_at"),
        collect_set(when(~is_sire, col("level"))).alias("dam_at"),
    )
    members = with_levels.join(offspring.hint("merge"), "tag_clean", "left")
    members = members.filter("is_given OR sire_at IS NOT NULL")
    members = materialize(members.sortWithinPartitions("level", "tag_clean"))
    release_materialized(animals, with_levels)
    return members


def _join_genes(df: DataFrame, genes: DataFrame, role: str) -> DataFrame:
    """Add the ``<role>_shares`` and ``<role>_variations`` of the animal in the column ``role``."""
    role_genes = genes.select("tag_clean", *_GENE_COLUMN_TYPES).toDF(
        role, *(f"{role}_{name}" for name in _GENE_COLUMN_TYPES)
    )
    # Force a sort-merge join: relatives' shares compress so well that even a small file can be
    # far too large to broadcast once decompressed.
    return skew_join(df, role_genes.hint("merge"), [role], "left")


@built_once
def _inherited_gene_columns() -> tuple[Column, Column]:
    """Build an animal's ``shares`` and ``variations`` columns from those of its parents.

    The animal inherits half of each parent's shares, and adds itself with a share of 1 and its
    own Mendelian sampling variance.
    """
    shares = []
    variances = []
    own_variance = lit(1.0)
    empty_map = create_map().cast(_GENE_COLUMN_TYPES["shares"])
    for role in _PARENT_COLUMNS:
        shares_col = f"{role}_shares"
        variances_col = f"{role}_variations"
        shares.append(coalesce(shares_col, empty_map))
        variances.append(
            coalesce(map_from_arrays(map_keys(shares_col), variances_col), empty_map)
        )
        self_kinship = _kinship_coefficient(
            transform(map_values(shares_col), lambda t: t * t), variances_col
        )
        own_variance -= coalesce(self_kinship, lit(0.0)) / 2
    inherited_shares = map_zip_with(*shares, lambda _, a, b: coalesce(a + b, a, b) / 2)
    ancestor_variances = map_zip_with(*variances, lambda _, a, b: coalesce(a, b))
    return (
        map_concat(inherited_shares, create_map("tag_clean", lit(1.0))).alias("shares"),
        concat(map_values(ancestor_variances), array(own_variance)).alias("variations"),
    )


def _kinship_coefficient(share_products: Column, variances_col: str) -> Column:
    terms = zip_with(
        share_products,
        variances_col,
        lambda product, d: coalesce(product * d, lit(0.0)),
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term) / 2
