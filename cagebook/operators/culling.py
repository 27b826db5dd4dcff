"""Select surplus animals for culling and plan the resulting cage actions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from cagebook.functions.status import is_surplus
from cagebook.operators.breeding import get_tags_by_tier
from cagebook.operators.joins import union_by_name, with_match_flag
from cagebook.operators.ranking import add_row_numbers
from cagebook.operators.requests import with_requested_flag
from cagebook.sinks.scratch import materialize


def with_cull_flags(
    live: DataFrame, plans: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add the ``planned``, ``requested``, ``spared`` and ``culled`` flags. A surplus animal is
    spared if it is planned or requested, and culled otherwise.
    """
    planned_tags = get_tags_by_tier(plans).select(col("tag").alias("tag_clean"))
    flagged = with_requested_flag(
        with_match_flag(live, planned_tags, "planned"), requests
    )
    is_reserved = col("planned") | col("requested")
    surplus = is_surplus("status")
    return flagged.withColumns(
        {"culled": surplus & ~is_reserved, "spared": surplus & is_reserved}
    )


def plan_cage_actions(animals: DataFrame) -> DataFrame:
    """Assign an ``action`` to each cage with surplus animals, given ``with_cull_flags`` output.

    Cages that can be closed, or merged because only females remain, also get a ``priority``. Those
    with the fewest animals left to move rank first.
    """
    is_retained = ~col("culled")
    action = (
        when(count_if("culled") == 0, "keep")
        .when(count_if(is_retained) == 0, "close")
        .when(count_if(is_retained & ~col("sex").eqNullSafe("F")) == 0, "merge")
        .otherwise("thin")
    )
    counts = [count_if(name).alias(name) for name in ("culled", "spared")]
    cages = materialize(
        animals.groupBy("cage")
        .agg(*counts, count_if(is_retained).alias("remaining"), action.alias("action"))
        .filter(col("culled") + col("spared") > 0)
    )
    is_freed = col("action").isin("close", "merge")
    ranked = add_row_numbers(
        cages.filter(is_freed), ["remaining", "-culled", "cage"], "priority"
    )
    return union_by_name(ranked, cages.filter(~is_freed))
