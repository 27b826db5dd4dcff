"""Streaming jobs that incrementally ingest new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cagebook.operators import breeding
from cagebook.operators.cleaning import filter_living, with_reorg_alert
from cagebook.operators.joins import anti_join, skew_join, union_by_name
from cagebook.operators.versions import get_latest_versions
from cagebook.schemas import ROSTER_COLUMNS, string_columns_ddl
from cagebook.sinks.output import Output
from cagebook.sinks.scratch import materialize
from cagebook.sources.exports import filter_live_tabs, parse_exports
from cagebook.sources.files import EXPORTS, PLAN_FILES, spread
from cagebook.sources.plan_files import parse_plan_files
from cagebook.sources.tables import read_table
from cagebook.streaming.runner import (
    CheckpointFn,
    process_available_batches,
    create_empty_df,
)

_SHEETS = (
    "sheet string, versions bigint, modified_at timestamp, path string,"
    " records bigint, cages bigint, needs_reorg boolean"
)
_RECORDS = (
    f"sheet string, path string, record_no bigint, {string_columns_ddl(ROSTER_COLUMNS)}"
)
_ALERTS = "path string, mating_no bigint, role string, tag string, alert string"


def stream_export_ingest(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    sep: str | None = None,
    skip_lines: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``live_sheets``: each sheet's latest live tab, with its counts and reorg alert.

    The tab's records are stored in ``live_records``. A newer file replaces all of a sheet's
    records; an older file never does. Unparseable input is written to ``live_rejects``.
    """
    out = out or Output.scratch(spark)
    sheets_table = out.stored(spark, "live_sheets", "sheet")
    records_table = out.stored(spark, "live_records", "sheet")
    rejects_table = out.stored(spark, "live_rejects", "path")
    sheets_table.create(create_empty_df(spark, _SHEETS))
    records_table.create(create_empty_df(spark, _RECORDS))

    def process_batch(
        files_df: DataFrame, version: int, checkpoint: CheckpointFn
    ) -> None:
        existing_df = sheets_table.lookup(files_df, before=version)
        incoming_df = files_df.select("sheet", "modified_at", "path")
        latest_df = checkpoint(
            get_latest_versions(union_by_name(existing_df, incoming_df))
        )
        updated_df = latest_df.join(incoming_df.select("path"), "path", "semi").select(
            "sheet", "path"
        )

        parsed = parse_exports(spread(files_df), sep, skip_lines, store=checkpoint)
        new_records_df = skew_join(parsed.rows, updated_df, ["path"])
        unchanged_df = anti_join(existing_df, updated_df.select("sheet"))
        counts_df = union_by_name(
            unchanged_df.select("path", "records", "cages"),
            _count_records_and_cages(new_records_df),
        )
        current_df = with_reorg_alert(
            latest_df.join(counts_df, "path", "left").fillna(0)
        )

        rejects_table.replace(parsed.rejects, version=version)
        records_table.replace(new_records_df, updated_df, version)
        sheets_table.replace(current_df, version=version)

    export_stream = EXPORTS.stream(
        spark, source, out.path("_checkpoints/exports"), files_per_batch
    )
    process_available_batches(
        filter_live_tabs(export_stream), out, "live_sheets", process_batch
    )
    return sheets_table.read().select(
        "sheet", "versions", "path", "records", "cages", "needs_reorg"
    )


def _count_records_and_cages(records_df: DataFrame) -> DataFrame:
    cage_counts_df = records_df.groupBy("path", "cage").count()
    return cage_counts_df.groupBy("path").agg(
        F.sum("count").alias("records"), count("*").alias("cages")
    )


def stream_breeder_alerts(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    plan_folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``breeder_alerts``: planned animals that are missing, of the wrong sex or unmarked.

    Each plan file is validated once, against a roster snapshot taken at the start of the run.
    Files that are not valid plans are recorded in ``plan_rejects``.
    """
    out = out or Output.scratch(spark)
    alerts_table = out.stored(spark, "breeder_alerts", "path")
    rejects_table = out.stored(spark, "plan_rejects", "path")
    alerts_table.create(create_empty_df(spark, _ALERTS))
    eligibility_df = materialize(
        breeding.get_eligibility_by_tag(
            filter_living(read_table(spark, source, "roster"))
        )
    )

    def process_batch(files_df: DataFrame, version: int, _: CheckpointFn) -> None:
        parsed = parse_plan_files(files_df)
        rejects_table.replace(parsed.rejects, version=version)
        slots_df = breeding.get_filled_slots(parsed.rows)
        alerts_table.replace(
            breeding.find_slot_alerts(slots_df, eligibility_df), version=version
        )

    checkpoint_dir = out.path("_checkpoints/plan_files")
    plan_stream = PLAN_FILES.stream(
        spark, plan_folder or source, checkpoint_dir, files_per_batch
    )
    process_available_batches(plan_stream, out, "breeder_alerts", process_batch)
    return alerts_table.read()
