"""Propose the next breeding pairs and trios."""

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    floor,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from cagebook.functions.cohorts import is_female, is_male
from cagebook.operators.genotypes import with_counts
from cagebook.operators.joins import with_group_totals
from cagebook.operators.kinship import with_kinship
from cagebook.operators.pedigree import Pedigree
from cagebook.operators.ranking import add_row_numbers
from cagebook.sinks.scratch import materialize
from cagebook.sources.plan_files import FIRST_CHOICE_TIER, RESERVE_TIER

# A female can be reassigned to any male in a group of this many consecutively ranked males.
SWAP_GROUP_SIZE = 4


def rank_by_active_count(candidates: DataFrame) -> DataFrame:
    """Rank animals by descending active count within lineage and sex, as a 0-based ``rank_no``.

    Ties are broken by a hash of the tag, because tag order would pair littermates. Animals are
    deduplicated by tag, keeping the first row.
    """
    attributes = struct("lineage", is_male().alias("is_male"), "hgrna_active")
    animals = (
        with_counts(candidates.filter(is_male() | is_female()))
        .dropna(subset=["tag_clean", "lineage"])
        .groupBy("tag_clean")
        .agg(min_by(attributes, "row_id").alias("row"))
        .select("tag_clean", "row.*", xxhash64("tag_clean").alias("lot"))
    )
    sort_keys = ["-hgrna_active", "lot", "tag_clean"]
    return add_row_numbers(animals, sort_keys, within=["lineage", "is_male"], start=0)


def assign_mating_pairs(
    ranked: DataFrame, pedigree: Pedigree, max_kinship: float
) -> DataFrame:
    """Assign two females to each male by rank, returning one row per pair with its ``kinship``.

    Within each swap group (``run``), the males' first females are then permuted to minimize the
    number of pairs whose kinship is unknown or at least ``max_kinship``. Ties go to the permutation
    with the smallest total displacement. The second females are permuted the same way. This can
    bring in a male that would otherwise be unpaired.
    """

    def assign_swap_groups(animals: DataFrame, sex: str, index: Column) -> DataFrame:
        return animals.select(
            "lineage",
            floor(index / SWAP_GROUP_SIZE).alias("run"),
            (index % SWAP_GROUP_SIZE).cast("int").alias("place"),
            (col("rank_no") % 2 == 0).alias("is_first"),
            col("tag_clean").alias(sex),
            col("hgrna_active").alias(f"{sex}_active"),
        )

    males = assign_swap_groups(ranked.filter("is_male"), "male", col("rank_no")).drop(
        "is_first"
    )
    females = assign_swap_groups(
        ranked.filter("NOT is_male"), "female", floor(col("rank_no") / 2)
    )
    candidate_pairs = females.join(
        males.withColumnRenamed("place", "his_place"), ["lineage", "run"]
    )
    # Every window below stays within a swap group, so one shuffle before the explode serves them all.
    candidate_pairs = with_kinship(materialize(candidate_pairs), pedigree).repartition(
        "lineage", "run"
    )

    all_permutations = array(
        *(lit(list(perm)) for perm in permutations(range(SWAP_GROUP_SIZE)))
    )
    female_group_keys = ["lineage", "run", "is_first"]
    permutation_window = Window.partitionBy(*female_group_keys, "order_no")
    male_rank_window = Window.partitionBy("lineage", "run").orderBy("his_place")
    score = struct(
        count("*").over(permutation_window),
        count_if(col("kinship") < max_kinship).over(permutation_window),
        -F.sum(F.abs(col("place") - col("his_place"))).over(permutation_window),
        "order_no",
    )
    return (
        candidate_pairs.select(
            "*", posexplode(all_permutations).alias("order_no", "order")
        )
        .filter(col("order")[col("place")] == col("his_place"))
        .drop("order")
        .withColumn("merit", score)
        .withColumn("best", F.max("merit").over(Window.partitionBy(*female_group_keys)))
        .filter(col("merit") == col("best"))
        .withColumn(
            "mating_no",
            col("run") * SWAP_GROUP_SIZE + dense_rank().over(male_rank_window),
        )
    )


def propose_ranked_matings(
    candidates: DataFrame,
    pedigree: Pedigree,
    max_kinship: float,
    first_choice_share: float,
) -> DataFrame:
    """Propose matings of the candidates, ranked best first within each lineage.

    ``expected_active`` is the mid-parent count and ``kinship`` is the maximum over the mating's
    pairs. A mating is a first choice if it is in the top ``first_choice_share`` of its lineage and
    its kinship is known to be below ``max_kinship``. All others go in the reserve tier.
    """
    pairs = assign_mating_pairs(rank_by_active_count(candidates), pedigree, max_kinship)
    matings = pairs.groupBy("lineage", "mating_no", "male").agg(
        max_by("female", "is_first").alias("female1"),
        when(count("*") == 2, min_by("female", "is_first")).alias("female2"),
        avg((col("male_active") + col("female_active")) / 2).alias("expected_active"),
        when(count("kinship") == count("*"), F.max("kinship")).alias("kinship"),
    )
    is_top_ranked = col("mating_no") <= ceil(col("matings") * first_choice_share)
    tier = when(
        is_top_ranked & (col("kinship") < max_kinship), FIRST_CHOICE_TIER
    ).otherwise(RESERVE_TIER)
    return (
        with_group_totals(
            materialize(matings), ["lineage"], "mating_no", matings=count("*")
        )
        .withColumn("tier", tier)
        .drop("matings")
    )
