"""Merge edits and plate sheets into the roster.

Both merges operate on the *ledger*: the roster's rows plus the timestamp and ID of each row's last
edit. Deleted rows are kept as tombstones, so that a late-arriving older edit cannot restore them.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from cagebook.functions.tags import clean_tag
from cagebook.operators.joins import anti_join, skew_join, union_by_name
from cagebook.operators.ranking import add_row_numbers
from cagebook.operators.sifting import split_by_bloom_filter
from cagebook.schemas import EDITABLE_COLUMNS, ROSTER_COLUMNS
from cagebook.sinks.scratch import materialize

EDIT_ORDER_COLUMNS = ["edited_at", "edit_id"]
LEDGER_COLUMNS = ["row_id", *ROSTER_COLUMNS, *EDIT_ORDER_COLUMNS, "deleted"]
MERGE_REPORT_COLUMNS = (
    "sample_row_id action tag cage sex genotype lineage plate".split()
)

# Rows inserted from plate sheets get IDs in this range, to avoid colliding with the roster's own.
APPENDED_ROW_ID_RANGE = range(1 << 60, 1 << 61)


def init_ledger(roster: DataFrame) -> DataFrame:
    """Create the initial ledger for a roster with no edits applied."""
    return roster.withColumns(
        {
            "edited_at": lit(None).cast("timestamp"),
            "edit_id": lit(None).cast("bigint"),
            "deleted": lit(False),
        }
    )


def get_current_roster(ledger: DataFrame) -> DataFrame:
    """Return the non-deleted rows, each with its ``last_edit_id``."""
    return ledger.filter(~col("deleted")).select(
        "row_id", *ROSTER_COLUMNS, col("edit_id").alias("last_edit_id")
    )


def latest_edit(columns: Sequence[str] = EDITABLE_COLUMNS) -> Column:
    """Return an aggregate that selects a row's latest edit, breaking ties by highest edit ID."""
    return F.max(struct(*EDIT_ORDER_COLUMNS, "deleted", *columns))


def edited_lines(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the edits and return only the changed ledger rows.

    Each row has the ``action`` taken and its previous values in the ``before`` struct. The ledger
    only needs to contain the edited rows, and may have a subset of the editable columns.
    """
    columns = [column for column in EDITABLE_COLUMNS if column in ledger.columns]
    latest_edits = edits.groupBy("row_id").agg(latest_edit(columns).alias("edit"))

    edit_version = struct(
        *(col("edit")[field].alias(field) for field in EDIT_ORDER_COLUMNS)
    )
    is_newer = col("edit_id").isNull() | (edit_version > struct(*EDIT_ORDER_COLUMNS))
    exists_before = col("deleted").eqNullSafe(False)
    exists_after = ~col("edit.deleted")
    action = (
        when(exists_before & exists_after, "updated")
        .when(exists_after, "inserted")
        .when(exists_before, "deleted")
        .otherwise("already absent")
    )
    return (
        latest_edits.join(ledger, "row_id", "left")
        .filter(is_newer)
        .withColumns({"action": action, "before": struct(*ledger.columns)})
        .withColumns(
            {
                name: col("edit")[name]
                for name in [*EDIT_ORDER_COLUMNS, "deleted", *columns]
            }
        )
        .select(*ledger.columns, "action", "before")
    )


class SampleMergeResult(NamedTuple):
    """The result of merging samples into the ledger.

    ``known`` has the ``MERGE_REPORT_COLUMNS`` of all current rows; ``updated`` and ``new`` hold
    full rows. All have the source ``sample_row_id``, if any, and the ``action`` taken. New rows
    have no ``row_id`` yet.
    """

    known: DataFrame
    updated: DataFrame
    new: DataFrame


def merge_samples(ledger: DataFrame, samples: DataFrame) -> SampleMergeResult:
    """Upsert cleaned samples by tag, inserting a row for each animal missing from the ledger.

    The last sample for a tag sets the plate location of matching rows and fills in null genotypes.
    """
    columns = [column for column in ROSTER_COLUMNS if column in samples.columns]
    sample = struct(col("row_id").alias("sample_row_id"), *columns)
    latest_samples = materialize(
        samples.groupBy(clean_tag("tag").alias("tag_clean"))
        .agg(max_by(sample, "row_id").alias("sample"))
        .select("tag_clean", "sample.*")
    ).dropna(subset=["tag_clean"])
    current_rows = ledger.filter(~col("deleted")).withColumn(
        "tag_clean", clean_tag("tag")
    )
    maybe_sampled, unsampled = split_by_bloom_filter(
        current_rows, latest_samples.select("tag_clean")
    )

    updates = latest_samples.select(
        "tag_clean", "sample_row_id", "plate", "genotype"
    ).withColumnsRenamed({"plate": "new_plate", "genotype": "new_genotype"})
    plate = coalesce("new_plate", "plate")
    genotype = coalesce("genotype", "new_genotype")
    is_unchanged = plate.eqNullSafe(col("plate")) & genotype.eqNullSafe(col("genotype"))
    action = when(is_unchanged, "unchanged").otherwise("updated")
    # A shuffle hash join on the narrow updates avoids sorting, and so spilling, the wide ledger rows.
    joined = skew_join(
        maybe_sampled, updates.hint("shuffle_hash"), ["tag_clean"], "left"
    )
    # All three results derive from this one join. Only updated rows need to keep all their values.
    merged_columns = {"action": action, "plate": plate, "genotype": genotype} | {
        column: when(~is_unchanged, col(column))
        for column in ROSTER_COLUMNS
        if column not in MERGE_REPORT_COLUMNS
    }
    merged = materialize(
        joined.withColumns(merged_columns).drop("new_plate", "new_genotype")
    )

    known = union_by_name(merged, unsampled.withColumn("action", lit("unchanged")))
    # Without a hint, Spark underestimates the size of one column of a wide table and may broadcast it.
    existing_tags = merged.select("tag_clean").hint("merge")
    new = anti_join(latest_samples, existing_tags).withColumns(
        {"deleted": lit(False), "action": lit("inserted")}
    )
    return SampleMergeResult(
        known=known.select("row_id", *MERGE_REPORT_COLUMNS),
        updated=merged.filter(col("action") == "updated"),
        new=materialize(new),
    )


def get_upserted_rows(merge_result: SampleMergeResult, ledger: DataFrame) -> DataFrame:
    """Return the ledger rows a merge updated or inserted, assigning a ``row_id`` to new ones."""
    appended = ledger.filter(
        col("row_id").between(APPENDED_ROW_ID_RANGE.start, APPENDED_ROW_ID_RANGE.stop)
    )
    next_row_id = (
        appended.agg(F.max("row_id") + 1).first()[0] or APPENDED_ROW_ID_RANGE.start
    )
    inserted = add_row_numbers(
        merge_result.new, ["sample_row_id"], "row_id", start=next_row_id
    )
    return union_by_name(merge_result.updated, inserted).select(*LEDGER_COLUMNS)
