"""Animal counts over time."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    create_map,
    datediff,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    months_between,
    percentile_approx,
    sequence,
    trunc,
    when,
    xxhash64,
)

from cagebook.functions.dates import month_end, quarter_end
from cagebook.functions.status import DEAD_PATTERN
from cagebook.functions.text import matches
from cagebook.operators.cleaning import FILL_DEFAULTS

PERIODS = {"month_end": month_end, "quarter_end": quarter_end}
MAX_PERIODS = 600

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def count_births(animals: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """Count ``animals`` born per group and period, and add the group's ``total`` over all periods."""
    counts = (
        animals.dropna(subset=list(keys))
        .groupBy(*keys, PERIODS[period]("birth_date").alias(period))
        .agg(count("birth_date").alias("animals"))
        .filter(col("animals") > 0)
    )
    # Each window partition has one row per period, so it stays bounded regardless of group size.
    return counts.withColumn("total", F.sum("animals").over(Window.partitionBy(*keys)))


def pivot_periods(
    births: DataFrame,
    keys: Sequence[str],
    period: str,
    pivot_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Pivot birth counts to one column per period in ``pivot_dates``, or in the data by default.

    Mistyped years can produce more periods than a sheet has columns, so inferred periods are capped
    at the ``MAX_PERIODS`` with the most births. The rest are combined in the ``other`` column.
    """
    label = col(period).cast("string")
    if pivot_dates is None:
        period_totals = births.groupBy(label.alias("day")).agg(
            F.sum("animals").alias("animals")
        )
        top_days = [
            row.day
            for row in period_totals.sort(desc("animals"), "day").take(MAX_PERIODS + 1)
        ]
        labels = sorted(top_days[:MAX_PERIODS]) + ["other"] * (
            len(top_days) > MAX_PERIODS
        )
        label = when(label.isin(labels), label).otherwise("other")
    else:
        labels = [day.isoformat() for day in pivot_dates]
    pivoted = (
        births.withColumn(period, label)
        .groupBy(*keys, "total")
        .pivot(period, labels)
        .agg(F.sum("animals"))
    )
    return pivoted.select(
        *(name for name in pivoted.columns if name != "total"), "total"
    )


def compute_monthly_census(records: DataFrame, end_date: date) -> DataFrame:
    """Count each lineage's animals and occupied cages at every month end up to ``end_date``.

    Each animal emits a +1 and a -1 event instead of a row for every month of its life. Running sums
    convert the events to cage occupancy, then cage openings and closings to the lineage's cage
    count. Both windows have at most one row per month in each partition.
    """
    cutoff_month = (end_date + timedelta(days=1)).replace(day=1)
    lifespans = (
        records.filter(col("lineage").isNotNull() & ~matches("status", DEAD_PATTERN))
        .withColumn("born", trunc("birth_date", "month"))
        .withColumn("gone", least(trunc("death_date", "month"), lit(cutoff_month)))
    )
    deltas_by_month = when(
        col("born") < col("gone"), create_map("born", lit(1), "gone", lit(-1))
    )
    events = (
        lifespans.select(
            "lineage", "cage", explode(deltas_by_month).alias("month", "change")
        )
        .groupBy("lineage", "cage", "month")
        .agg(F.sum("change").alias("change"))
    )

    occupancy = F.sum("change").over(
        Window.partitionBy("lineage", "cage").orderBy("month")
    )
    cage_delta = (occupancy > 0).cast("int") - (occupancy - col("change") > 0).cast(
        "int"
    )
    lineage_deltas = (
        events.withColumn(
            "opened", when(col("cage").isNotNull(), cage_delta).otherwise(0)
        )
        .groupBy("lineage", "month")
        .agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))
    )

    lineage_window = Window.partitionBy("lineage").orderBy("month")
    intervals = lineage_deltas.select(
        "lineage",
        "month",
        months_between(lead("month").over(lineage_window), "month")
        .cast("int")
        .alias("months"),
        F.sum("change").over(lineage_window).alias("animals"),
        F.sum("opened").over(lineage_window).alias("cages"),
    ).filter(col("animals") > 0)
    return intervals.withColumn(
        "later", explode(sequence(lit(0), col("months") - 1))
    ).select(
        "lineage",
        month_end(add_months("month", "later")).alias("month_end"),
        "animals",
        "cages",
    )


def estimate_inventory(records: DataFrame) -> DataFrame:
    """Estimate distinct animals and cages per lineage and overall, using mergeable HLL sketches."""

    def build_sketch(name: str) -> Column:
        # Hash first, because the sketch would ignore empty strings.
        return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), _SKETCH_BITS)

    sketches = (
        records.fillna({"lineage": FILL_DEFAULTS["lineage"]})
        .groupBy("lineage")
        .agg(
            count("*").alias("sheet_rows"),
            build_sketch("tag_clean").alias("animals"),
            build_sketch("cage").alias("cages"),
        )
    )
    overall = sketches.agg(
        coalesce(F.sum("sheet_rows"), lit(0)).alias("sheet_rows"),
        hll_union_agg("animals").alias("animals"),
        hll_union_agg("cages").alias("cages"),
    ).withColumns({"level": lit("all"), "lineage": lit("*")})
    all_levels = sketches.withColumn("level", lit("lineage")).unionByName(overall)
    estimates = [hll_sketch_estimate(name).alias(name) for name in ("animals", "cages")]
    return all_levels.select("level", "lineage", "sheet_rows", *estimates)


def estimate_lifespan_quantiles(
    records: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Count each lineage's dated ``deaths`` and estimate lifespan percentiles ``p<n>`` in days."""
    lifespan_days = datediff("death_date", "birth_date").cast("bigint")
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        records.select("lineage", lifespan_days.alias("days"))
        .filter(col("lineage").isNotNull() & (col("days") >= 0))
        .groupBy("lineage")
        .agg(
            count("*").alias("deaths"),
            percentile_approx("days", fractions, _QUANTILE_ACCURACY).alias("days"),
        )
        .select(
            "lineage",
            "deaths",
            *(
                get("days", i).alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
