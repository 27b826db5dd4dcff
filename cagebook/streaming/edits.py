"""Streaming jobs that process roster edits.

Edits can arrive arbitrarily late and may be delivered twice. These jobs set no watermark because
late edits must never be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, unix_micros, when

from cagebook.functions.dates import to_utc_wall_time
from cagebook.functions.status import (
    BREEDER_MARKER,
    is_dead,
    is_surplus,
    is_transferred,
    status_of,
)
from cagebook.functions.text import contains
from cagebook.operators import cages, merging
from cagebook.operators.cleaning import is_living
from cagebook.operators.joins import union_by_name
from cagebook.schemas import EDITABLE_COLUMNS
from cagebook.sinks.output import Output
from cagebook.sources.tables import read_table, stream_table
from cagebook.streaming.runner import (
    CheckpointFn,
    process_available_batches,
    materialize_aggregate,
)


def stream_roster_upsert(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``edited_lines``: the latest edit and the edit count for each edited roster row."""
    latest_edits_df = (
        stream_table(spark, source, "roster_edits", files_per_batch)
        .dropDuplicates(["edit_id"])
        .groupBy("row_id")
        .agg(merging.latest_edit().alias("edit"), count("*").alias("edits"))
        .select(
            "row_id",
            col("edit.edit_id").alias("last_edit_id"),
            *(f"edit.{column}" for column in ["deleted", *EDITABLE_COLUMNS]),
            "edits",
        )
    )
    return materialize_aggregate(
        latest_edits_df, out or Output.scratch(spark), "edited_lines", "row_id"
    )


def stream_daily_marks(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``daily_marks``: edit counts by kind and UTC edit date.

    An edit is late if it was synced more than an hour after it was made.
    """
    status = status_of("dod")
    edit_kind = (
        when(col("deleted"), "deleted")
        .when(is_dead("dod"), "dead")
        .when(is_transferred(status), "transfer")
        .when(is_surplus(status), "surplus")
        .when(contains(status, BREEDER_MARKER), "breeder")
        .otherwise("other")
    )
    is_late = unix_micros("synced_at") - unix_micros("edited_at") > 3600 * 1_000_000
    daily_counts_df = (
        stream_table(spark, source, "roster_edits", files_per_batch)
        .select(
            "edit_id",
            to_utc_wall_time("edited_at").cast("date").alias("edit_day"),
            edit_kind.alias("kind"),
            is_late.alias("is_late"),
        )
        .dropDuplicates(["edit_id"])
        .groupBy("edit_day", "kind")
        .agg(count("*").alias("edits"), count_if("is_late").alias("late_edits"))
    )
    return materialize_aggregate(
        daily_counts_df, out or Output.scratch(spark), "daily_marks", "edit_day", "kind"
    )


def stream_cage_surplus(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``cage_surplus``: each cage's size and surplus fraction after applying the edits.

    The roster is read only once, to initialize the ``cage_lines`` state table. Each micro-batch
    then looks up just the rows it edits, subtracts them from their previous cages and adds them to
    their new ones.
    """
    out = out or Output.scratch(spark)
    state_table = out.stored(spark, "cage_lines", "row_id")
    metrics_table = out.stored(spark, "cage_surplus", "cage")
    if not metrics_table.exists():
        roster_df = read_table(spark, source, "roster")
        state_table.create(
            merging.init_ledger(roster_df.select("row_id", "cage", "dod"))
        )
        metrics_table.create(_compute_cage_metrics(state_table.read()))

    def process_batch(
        edits_df: DataFrame, version: int, checkpoint: CheckpointFn
    ) -> None:
        changes_df = checkpoint(
            merging.edited_lines(state_table.lookup(edits_df, before=version), edits_df)
        )
        before_df = changes_df.select("before.*")
        after_df = changes_df.drop("action", "before")
        updated_metrics_df = checkpoint(
            cages.adjust_cage_stats(
                metrics_table.lookup(
                    union_by_name(before_df, after_df), before=version
                ),
                leaving=_compute_cage_metrics(before_df),
                arriving=_compute_cage_metrics(after_df),
            )
        )
        is_empty = col("cage_size") == 0
        state_table.replace(after_df, version=version)
        metrics_table.replace(
            updated_metrics_df.filter(~is_empty),
            updated_metrics_df.filter(is_empty),
            version,
        )

    edit_stream = stream_table(spark, source, "roster_edits", files_per_batch)
    process_available_batches(edit_stream, out, "cage_surplus", process_batch)
    return metrics_table.read().select(
        "cage", "cage_size", "disp_count", "disp_fraction"
    )


def _compute_cage_metrics(lines: DataFrame) -> DataFrame:
    living_df = lines.filter(~col("deleted") & is_living())
    return cages.compute_cage_stats(living_df.withColumn("status", status_of("dod")))
