"""Parse genotype counts and derive summary statistics and chart data from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from cagebook.functions.genotypes import (
    ACTIVE_COUNT_COLUMNS,
    COUNT_COLUMNS,
    allele,
    split_genotype_counts,
    counts_in,
    has_four_counts,
    transgene,
)
from cagebook.functions.text import all_null
from cagebook.sinks.scratch import materialize

MAX_SOURCE_COLUMNS = {
    "max_e": "e_num",
    "max_i": "i_num",
    "max_s": "s_num",
    "max_ina": "ina_num",
    "max_total": "hgrna_total",
    "max_active": "hgrna_active",
}


def _sum_ignoring_nulls(columns: Sequence[str]) -> Column:
    return sum(coalesce(name, lit(0)) for name in columns)


def with_counts(rows: DataFrame) -> DataFrame:
    """Add the four counts, the three totals used to select breeders, and ``genotype_invalid``."""
    return (
        rows.withColumn("_pieces", split_genotype_counts("genotype"))
        .withColumns(counts_in("_pieces"))
        .withColumns(
            {
                "hgrna_total": _sum_ignoring_nulls(COUNT_COLUMNS),
                "hgrna_active": _sum_ignoring_nulls(ACTIVE_COUNT_COLUMNS),
                "hgrna_early_mid": col("e_num") + col("i_num"),
                "genotype_invalid": col("genotype").isNotNull()
                & ~has_four_counts("genotype"),
            }
        )
        .drop("_pieces")
    )


def filter_complete_counts(rows: DataFrame) -> DataFrame:
    """Keep the rows whose genotype has all four counts, and add the count columns."""
    return with_counts(rows.filter(has_four_counts("genotype")))


def with_alleles(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"allele": allele("genotype"), "transgene": transgene("genotype")}
    )


def compute_max_counts(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the maximum counts and totals, overall or grouped by non-null ``keys``."""
    maxima = [F.max(column).alias(name) for name, column in MAX_SOURCE_COLUMNS.items()]
    return counts_df.dropna(subset=list(keys)).groupBy(*keys).agg(*maxima)


def compute_active_shares(counts_df: DataFrame) -> DataFrame:
    """Unpivot the three active counts and add each one's share of their sum, skipping all-null rows."""
    count_structs = [
        struct(lit(kind).alias("kind"), col(kind).alias("amount"))
        for kind in ACTIVE_COUNT_COLUMNS
    ]
    # A separate filter would be pushed down below the projection and repeat the genotype parsing.
    amounts = inline(when(~all_null(ACTIVE_COUNT_COLUMNS), array(*count_structs)))
    return counts_df.select("row_id", amounts, "hgrna_active").withColumn(
        "share", try_divide("amount", "hgrna_active")
    )


def compute_weighted_histogram(
    rows: DataFrame,
    value_col: str,
    series_col: str,
    weight_col: str,
    num_bins: int = 10,
) -> DataFrame:
    """Count rows and sum weights per series in equal-width bins spanning the full value range."""
    value_totals = materialize(
        rows.dropna(subset=[weight_col])
        .groupBy(value_col, series_col)
        .agg(count("*").alias("animals"), F.sum(weight_col).alias("weight"))
    ).dropna(subset=[value_col])
    low, high = (
        bound or 0
        for bound in value_totals.agg(F.min(value_col), F.max(value_col)).first()
    )
    span = high - low
    uncapped_bin = floor(try_divide((col(value_col) - low) * num_bins, lit(span)))
    bin_no = least(coalesce(uncapped_bin, lit(0)), lit(num_bins - 1)).cast("int")
    return (
        value_totals.groupBy(bin_no.alias("bin_no"), series_col)
        .agg(F.sum("animals").alias("animals"), F.sum("weight").alias("weight"))
        .select(
            "bin_no",
            series_col,
            (low + col("bin_no").cast("double") * span / num_bins).alias("bin_low"),
            (low + (col("bin_no").cast("double") + 1) * span / num_bins).alias(
                "bin_high"
            ),
            "animals",
            "weight",
        )
    )
