"""Validate each animal's conditional allele and transgene against its parents' genotypes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_and,
    col,
    count,
    count_if,
    lit,
    min_by,
    nullifzero,
    struct,
    when,
)

from cagebook.functions.genotypes import allele
from cagebook.functions.text import contains, trim_whitespace
from cagebook.operators.cleaning import explode_parent_tags
from cagebook.operators.joins import skew_join

# Allele pairs, indexed by their number of floxed copies.
ALLELE_PAIRS = ["+/+", "f/+", "f/f"]
CONFLICT_TYPES = ["allele_conflict", "transgene_conflict"]

_PARENT_ROLES = ["father", "mother"]


def count_floxed_alleles(genotype_col: str) -> Column:
    position = array_position(lit(ALLELE_PAIRS), trim_whitespace(allele(genotype_col)))
    return nullifzero(position).cast("int") - 1


def check_offspring_genotypes(offspring: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``copies``, the probabilities ``p0`` to ``p2`` of each copy number, and a ``verdict``.

    Multiple candidates for a parent are treated as equally likely. Each candidate's genotype comes
    from its first record, preferring the live tab over the archive. If any candidate is untested,
    the probabilities are null.
    """
    first_genotype = min_by("genotype", struct(col("origin") != "live", "row_id"))
    genotypes = records.groupBy(col("tag_clean").alias("parent")).agg(
        first_genotype.alias("genotype")
    )
    parent_cells = offspring.unpivot("row_id", _PARENT_ROLES, "side", "cell")
    candidates = (
        explode_parent_tags(parent_cells, "parent", "cell")
        .select("row_id", "side", "parent")
        .distinct()
    )

    def transmission_probability(role: str) -> Column:
        has_role = col("side") == role
        copies = when(has_role, count_floxed_alleles("genotype"))
        return when(count(copies) == count_if(has_role), avg(copies) / 2)

    p_sire, p_dam = map(transmission_probability, _PARENT_ROLES)
    probs = {
        "p0": (1 - p_sire) * (1 - p_dam),
        "p1": p_sire * (1 - p_dam) + p_dam * (1 - p_sire),
        "p2": p_sire * p_dam,
    }
    expected = (
        skew_join(candidates, genotypes, ["parent"], "left")
        .groupBy("row_id")
        .agg(
            *(prob.alias(name) for name, prob in probs.items()),
            bool_and(contains("genotype", "cre-")).alias("lack_transgene"),
        )
    )
    verdict = (
        when(col("p0").isNull(), "parents_unknown")
        .when(col("copies").isNull(), "untested")
        .when(array(*probs)[col("copies")] == 0, "allele_conflict")
        .when(
            contains("genotype", "cre+") & col("lack_transgene"), "transgene_conflict"
        )
        .otherwise("consistent")
    )
    return (
        offspring.join(expected, "row_id", "left")
        .withColumn("copies", count_floxed_alleles("genotype"))
        .withColumn("verdict", verdict)
        .drop("lack_transgene")
    )
