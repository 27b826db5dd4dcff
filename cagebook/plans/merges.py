"""Jobs that maintain a persisted copy of the roster and its change history.

The copy is the ``roster_ledger`` table in the output directory, initialized from the source
roster. Each run writes only the changed rows in a single commit, so runs are atomic and
idempotent.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cagebook.operators import history, merging
from cagebook.operators.joins import union_by_name
from cagebook.operators.plates import clean_samples
from cagebook.operators.summaries import count_rows_by_group
from cagebook.sinks.output import Output
from cagebook.sinks.scratch import materialize
from cagebook.sinks.stored import VersionedTable
from cagebook.sources.tables import read_table


def _open_ledger_table(spark: SparkSession, source: str, out: Output) -> VersionedTable:
    ledger = out.stored(spark, "roster_ledger", "row_id")
    ledger.create(merging.init_ledger(read_table(spark, source, "roster")))
    return ledger


def apply_roster_edits(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Merge edits into the stored roster and return the updated roster.

    The latest edit by edit time wins, even if edits arrive out of order or are duplicated. Also
    writes the counts of inserted, updated and deleted rows.
    """
    out = out or Output.scratch(spark)
    ledger = _open_ledger_table(spark, source, out)
    edits_df = read_table(spark, source, "roster_edits")
    changes_df = materialize(
        merging.edited_lines(ledger.lookup(edits_df), edits_df).drop("before")
    )
    out.report("edit_counts", count_rows_by_group(changes_df, ["action"], "lines"))
    ledger.replace(changes_df.drop("action"))
    return merging.get_current_roster(ledger.read())


def merge_plate_rows(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Upsert plate samples into the stored roster.

    Inserts new animals, updates wells and fills in missing genotypes. Returns every row after the
    merge, with its matched sample and merge action.
    """
    ledger = _open_ledger_table(spark, source, out or Output.scratch(spark))
    existing_df = ledger.read()
    samples_df = clean_samples(read_table(spark, source, "plate_samples"))
    merge_result = merging.merge_samples(existing_df, samples_df)
    ledger.replace(merging.get_upserted_rows(merge_result, existing_df))
    return union_by_name(merge_result.known, merge_result.new).select(
        col("row_id").alias("roster_row_id"), *merging.MERGE_REPORT_COLUMNS
    )


def roster_history(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    as_of: datetime | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each roster row from the roster and all its edits.

    Overwrites the ``roster_history`` table. If ``as_of`` is given, also writes a point-in-time
    snapshot and returns it instead of the history. A naive ``as_of`` is interpreted as UTC.
    """
    roster_df, edits_df = (
        read_table(spark, source, name) for name in ("roster", "roster_edits")
    )
    out = out or Output.scratch(spark)
    versions_df = out.table(
        "roster_history", history.build_row_versions(roster_df, edits_df)
    )
    if as_of is None:
        return versions_df
    snapshot_df = history.snapshot_as_of(
        versions_df, as_of.replace(tzinfo=as_of.tzinfo or UTC)
    )
    out.report("roster_as_of", snapshot_df.sort("row_id"))
    return snapshot_df
