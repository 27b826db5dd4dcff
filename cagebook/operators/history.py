"""Version history (SCD type 2) and point-in-time snapshots of roster rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from cagebook.operators.joins import semi_join, anti_join, union_by_name
from cagebook.operators.ranking import add_row_numbers
from cagebook.operators.sifting import split_by_bloom_filter
from cagebook.schemas import EDITABLE_COLUMNS


def build_row_versions(roster: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each row's versions, numbered from 1, with cell values, ``valid_from`` and ``valid_to``.

    Timestamp ties go to the highest ``edit_id``. A no-op edit creates no version, and a deletion
    only closes the current one. Adjacent states are matched by a self-join on a global row number,
    because a window would send all edits of a row to a single task.
    """
    base_rows = roster.select("row_id", *EDITABLE_COLUMNS)
    edited_ids = edits.select("row_id")
    base_rows, unedited = split_by_bloom_filter(base_rows, edited_ids)
    cells = struct(*EDITABLE_COLUMNS)
    edit_states = edits.groupBy("row_id", col("edited_at").alias("valid_from")).agg(
        max_by(when(~col("deleted"), cells), "edit_id").alias("cells")
    )
    states = union_by_name(
        edit_states,
        semi_join(base_rows, edited_ids).select("row_id", cells.alias("cells")),
    )
    states = states.withColumn("is_edit", col("valid_from").isNotNull())
    states = add_row_numbers(states, ["row_id", "is_edit", "valid_from"], "place")

    prev_states = states.selectExpr("row_id", "place + 1 AS place", "cells AS old")
    changes = states.join(prev_states, ["row_id", "place"], "left").filter(
        "NOT cells <=> old"
    )
    changes = add_row_numbers(changes.drop("old"), ["place"], "change_no")
    end_times = changes.selectExpr(
        "row_id", "change_no - 1 AS change_no", "valid_from AS valid_to"
    )
    intervals = changes.dropna(subset=["cells"]).join(
        end_times, ["row_id", "change_no"], "left"
    )
    versions = add_row_numbers(
        intervals, ["change_no"], "version_no", within=["row_id"]
    )
    return union_by_name(
        versions.select("row_id", "version_no", "cells.*", "valid_from", "valid_to"),
        union_by_name(anti_join(base_rows, edited_ids), unedited).withColumn(
            "version_no", lit(1)
        ),
    )


def snapshot_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the roster as of ``timestamp``, including edits made at exactly that time."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= timestamp)
    has_not_ended = col("valid_to").isNull() | (col("valid_to") > timestamp)
    return history.filter(has_started & has_not_ended).select(
        "row_id", *EDITABLE_COLUMNS
    )
