"""Jobs that process tabs exported from multiple roster spreadsheets."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from cagebook.operators import cleaning, versions
from cagebook.operators.cleaning import CAGE_STAT_COLUMNS, CleaningConfig
from cagebook.operators.joins import union_by_name
from cagebook.operators.summaries import count_rows_by_group
from cagebook.plans.cages import (
    ALL_CAGES,
    EUTHANASIA,
    FEMALE_CONSOLIDATION,
    build_daily_reports,
)
from cagebook.plans.roster import CLEANED_CELLS
from cagebook.sinks.output import Output
from cagebook.sinks.scratch import materialize
from cagebook.sources.exports import filter_live_tabs, parse_exports, with_sheet_and_tab
from cagebook.sources.files import EXPORTS, PLAN_FILES, WORKBOOKS, spread


def read_roster_exports(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    sep: str | None = None,
    skip_lines: int | None = None,
) -> DataFrame:
    """Parse all exported tabs into one DataFrame of raw strings, mapping columns by header.

    Writes the records to ``export_records``, with ``sheet`` and ``tab`` columns for filtering, and
    any unparseable files and records to ``rejected_exports``.
    """
    files_df = spread(EXPORTS.read(spark, source))
    if not out:
        return parse_exports(files_df, sep, skip_lines).rows
    records_df, rejects_df = parse_exports(files_df, sep, skip_lines, store=materialize)
    out.table("rejected_exports", rejects_df)
    return out.table("export_records", with_sheet_and_tab(records_df)).drop(
        "sheet", "tab"
    )


def sheet_tabs(spark: SparkSession, source: str) -> DataFrame:
    """Return the export count and latest export path for each sheet and tab."""
    return (
        with_sheet_and_tab(EXPORTS.read(spark, source))
        .groupBy("sheet", "tab")
        .agg(
            count("*").alias("versions"),
            max_by("path", struct("modified_at", "path")).alias("newest_path"),
        )
    )


def import_roster_exports(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    sep: str | None = None,
    skip_lines: int | None = None,
    drop_dead: bool = True,
    drop_transfers: bool = True,
    drop_headers: bool = True,
) -> DataFrame:
    """Clean each exported file as an independent roster and store the remaining animals.

    Maintains four tables keyed by file path, so re-importing a file replaces its previous rows:
    ``imported_animals``, ``import_rejects``, ``import_counts`` (animal and cage counts after each
    cleaning stage) and ``imported_files`` (modification times). Returns ``imported_animals``.
    """
    out = out or Output.scratch(spark)
    config = CleaningConfig(
        drop_dead=drop_dead, drop_transfers=drop_transfers, drop_headers=drop_headers
    )
    files_df = EXPORTS.read(spark, source)
    parsed = parse_exports(spread(files_df), sep, skip_lines, store=materialize)
    records_df = parsed.rows.withColumn("row_id", col("record_no"))

    tables = {
        "imported_files": files_df.select("path", "modified_at"),
        "import_rejects": parsed.rejects,
        "import_counts": cleaning.count_cleaning_stages(
            records_df, config, within=["path"]
        ),
        "imported_animals": cleaning.clean(records_df, config, within=["path"]).drop(
            "row_id"
        ),
    }
    out.replace_by_key(files_df.select("path"), tables)

    animals_df = out.stored(spark, "imported_animals", "path").read()
    return animals_df.select(
        "path", "record_no", *CLEANED_CELLS, "plate_id", "position", *CAGE_STAT_COLUMNS
    )


def consolidate_exports(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    sep: str | None = None,
    skip_lines: int | None = None,
) -> DataFrame:
    """Build the daily cage, consolidation and euthanasia reports from each sheet's latest live tab.

    Writes the three reports, each covering all sheets, and a report of rejects. Also writes and
    returns per-sheet counts. A rejected or empty file yields zero counts rather than falling back
    to an older version.
    """
    out = out or Output.scratch(spark)
    files_df = filter_live_tabs(EXPORTS.read(spark, source))
    latest_paths_df = materialize(
        versions.get_latest_versions(files_df).select("sheet", "path")
    )
    latest_files_df = spread(files_df).join(
        latest_paths_df.select("path"), "path", "semi"
    )
    records_df, rejects_df = parse_exports(
        latest_files_df, sep, skip_lines, store=materialize
    )
    out.report("rejected_exports", rejects_df)
    live_df = cleaning.filter_living(
        with_sheet_and_tab(records_df).withColumnRenamed("record_no", "row_id")
    )
    reports = build_daily_reports(live_df, out, within=["sheet"])

    dfs_by_metric = {
        "animals": live_df,
        "cages": reports[ALL_CAGES],
        "female_groups": reports[FEMALE_CONSOLIDATION],
        "euthanasia_groups": reports[EUTHANASIA],
    }
    counts_df = union_by_name(
        *(
            count_rows_by_group(df, ["sheet"], name)
            for name, df in dfs_by_metric.items()
        )
    )
    sheet_counts_df = counts_df.groupBy("sheet").agg(
        *(F.sum(name).alias(name) for name in dfs_by_metric)
    )
    summary_df = cleaning.with_reorg_alert(
        latest_paths_df.join(sheet_counts_df, "sheet", "left").fillna(0)
    )
    return out.table(out.dated("sheet_counts"), summary_df)


def export_changes(
    spark: SparkSession,
    source: str,
    *,
    sep: str | None = None,
    skip_lines: int | None = None,
) -> DataFrame:
    """Diff consecutive exports of each sheet for additions, removals, moves and status changes."""
    files_df = filter_live_tabs(EXPORTS.read(spark, source))
    records_df = parse_exports(spread(files_df), sep, skip_lines).rows
    return versions.diff_versions(files_df, records_df)


def source_freshness(
    spark: SparkSession, source: str, *, hours: float = 1.0
) -> DataFrame:
    """Return each input file's modification time, size and freshness flag.

    A file is fresh if it was modified within ``hours`` of the latest file of the same type.
    """
    return union_by_name(
        *(
            versions.check_freshness(
                file_source.read(spark, source), timedelta(hours=hours)
            ).select(lit(file_source.table).alias("source"), "*")
            for file_source in (EXPORTS, PLAN_FILES, WORKBOOKS)
        )
    )
