"""Sample plate jobs: build layouts and lists from workbooks, and map roster animals to wells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cagebook.functions.cohorts import is_ungenotyped
from cagebook.functions.text import matches
from cagebook.functions.wells import WELL_COLUMNS
from cagebook.operators import plates
from cagebook.operators.cleaning import with_plate_positions
from cagebook.operators.joins import union_by_name
from cagebook.operators.plates import SAMPLE_LIST_COLUMNS, WELL_ORDER
from cagebook.operators.ranking import build_ranked_listing, sort_by_keys
from cagebook.operators.summaries import count_rows_by_group
from cagebook.plans.inputs import read_all_animals, read_live_animals
from cagebook.schemas import COLUMN_PRESETS, ROSTER_HEADERS
from cagebook.sinks.output import Output
from cagebook.sinks.scratch import materialize
from cagebook.sinks.workbooks import Tab, save_with_tabs
from cagebook.sources.files import WORKBOOKS
from cagebook.sources.tables import read_table
from cagebook.sources.workbooks import (
    to_plate_samples,
    decode_workbooks,
    split_samples_and_rejects,
)

LAYOUT_ORDER = ["source_file", "well_row"]

# Column-to-header mappings for the tabs added to the bench workbooks.
_LAYOUT_TAB = {"well_row": "Row"} | {f"c{column}": column for column in WELL_COLUMNS}
_SAMPLE_TAB = {
    "plate_id": "Plate",
    "well_row": "Row",
    "well_col": "Column",
    "tag_label": "Tag",
    "lineage": "Lineage",
}
_ROSTER_TAB = {column: ROSTER_HEADERS[column] for column in COLUMN_PRESETS["master"]}


def _read_plate_samples(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "plate_samples")


def read_plate_workbooks(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Read the first tab of every sample workbook into one DataFrame, with cells as strings.

    Writes the result to ``workbook_samples`` and unreadable workbooks to ``rejected_workbooks``.
    """
    decoded = decode_workbooks(WORKBOOKS.read(spark, source))
    samples, rejects = split_samples_and_rejects(
        materialize(decoded) if out else decoded
    )
    if out:
        out.table("rejected_workbooks", rejects)
        out.table("workbook_samples", samples)
    return samples


def process_plate_workbooks(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Convert sample workbooks to layouts, sample lists and roster rows; return counts per file.

    Writes ``plate_layouts``, ``plate_sample_lists``, ``plate_roster_rows``, ``plate_counts`` and
    ``plate_rejects`` keyed by source file, so reprocessing a workbook overwrites its previous rows.
    The source workbooks are not modified.
    """
    out = out or Output.scratch(spark)
    files = WORKBOOKS.read(spark, source)
    decoded = materialize(decode_workbooks(files))
    samples = to_plate_samples(decoded)
    rejects = split_samples_and_rejects(decoded).rejects.withColumnRenamed(
        "path", "source_file"
    )
    wells = materialize(plates.complete_plates(samples))
    counts = plates.plate_counts(wells)
    is_accepted = col("reason").isNull().alias("accepted")
    count_columns = counts.drop("source_file").columns
    file_counts = (
        union_by_name(counts, rejects)
        .select("source_file", is_accepted, *count_columns)
        .fillna(0)
    )

    tables = {
        "plate_counts": file_counts,
        "plate_rejects": rejects,
        "plate_layouts": sort_by_keys(
            plates.build_plate_layouts(samples), *LAYOUT_ORDER
        ),
        "plate_sample_lists": sort_by_keys(
            wells.select(*SAMPLE_LIST_COLUMNS), *WELL_ORDER
        ),
        "plate_roster_rows": sort_by_keys(plates.to_roster_rows(wells), *WELL_ORDER),
    }
    out.replace_by_key(files.select(col("path").alias("source_file")), tables)
    return file_counts.withColumnRenamed("source_file", "path")


def write_plate_workbooks(
    spark: SparkSession, source: str, out: Output | None = None, *, initials: str = ""
) -> DataFrame:
    """Save a copy of each workbook with tabs for its layout, sample list and roster rows.

    Copies are written to ``yymmdd-bench_workbooks``. When printed, each tab shows its name, the
    ``initials`` and the date. Writes and returns one status row per workbook, with ``reason`` set
    if no copy was saved.
    """
    out = out or Output.scratch(spark)
    files = WORKBOOKS.read(spark, source)
    decoded = materialize(decode_workbooks(files))
    samples = to_plate_samples(decoded)
    wells = plates.complete_plates(samples)
    tabs = {
        "Layout": Tab(plates.build_plate_layouts(samples), _LAYOUT_TAB, LAYOUT_ORDER),
        "Sample list": Tab(wells, _SAMPLE_TAB, WELL_ORDER),
        "Roster rows": Tab(plates.to_roster_rows(wells), _ROSTER_TAB, WELL_ORDER),
    }
    with out.publishing(spark, out.dated("bench_workbooks")) as output_dir:
        saved = save_with_tabs(files, tabs, output_dir, initials)
    write_results = union_by_name(
        saved, split_samples_and_rejects(decoded).rejects
    ).select(
        "path",
        col("reason").isNull().alias("saved"),
        "added_rows",
        "size_bytes",
        "reason",
    )
    out.report("bench_receipts", write_results)
    return write_results


def clean_plate_sheets(spark: SparkSession, source: str) -> DataFrame:
    """Clean sample rows: zero-pad well columns, coalesce lineage, split parents and add labels."""
    return plates.clean_samples(_read_plate_samples(spark, source)).select(
        *"row_id source_file plate_id well_row well_col lineage".split(),
        *"father mother parents_invalid tag_label plate info".split(),
    )


def plate_sample_list(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """List all 96 wells of each plate with their samples, flagging off-grid and duplicate wells."""
    wells = plates.complete_plates(_read_plate_samples(spark, source)).select(
        *SAMPLE_LIST_COLUMNS
    )
    if out:
        out.report("plate_sample_list", sort_by_keys(wells, *WELL_ORDER))
    return wells


def plate_layout(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Pivot each plate into a grid of tag and lineage labels, and report duplicate wells."""
    samples = _read_plate_samples(spark, source)
    layouts = plates.build_plate_layouts(samples)
    if out:
        out.report("plate_layout", sort_by_keys(layouts, *LAYOUT_ORDER))
        out.report("shared_wells", plates.shared_wells(samples))
    return layouts


def plate_roster_rows(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Convert each well to a 15-column roster row and write a report to paste into the roster."""
    rows = plates.to_roster_rows(
        plates.complete_plates(_read_plate_samples(spark, source))
    )
    if out:
        out.report(
            "plate_roster_rows",
            sort_by_keys(rows, *WELL_ORDER).select(*COLUMN_PRESETS["master"]),
        )
    return rows


def assign_wells(
    spark: SparkSession, source: str, *, lineage: str = "ins21"
) -> DataFrame:
    """Assign a lineage's ungenotyped animals to wells on new plates in column-major order."""
    ungenotyped = read_live_animals(spark, source, is_ungenotyped(lineage))
    return plates.assign_to_new_plates(
        ungenotyped.select("row_id", "tag", "cage", "lineage")
    )


def ungenotyped_plate_map(
    spark: SparkSession, source: str, *, lineage: str = "ins21"
) -> DataFrame:
    """Map the existing sample locations of a lineage's ungenotyped animals by plate."""
    ungenotyped = read_live_animals(spark, source, is_ungenotyped(lineage))
    return plates.build_location_map(with_plate_positions(ungenotyped))


def plate_pick_list(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    plate_ids: Sequence[str] = (),
) -> DataFrame:
    """List samples with their pick order, optionally filtered to ``plate_ids``.

    Also writes the number of samples in each row of each plate.
    """
    locations = with_plate_positions(read_table(spark, source, "roster"))
    if plate_ids:
        locations = locations.filter(col("plate_id").isin(*plate_ids))
    picks = plates.assign_pick_order(locations).select(
        *"row_id plate_id pick_no well_row well_col tag_label lineage".split()
    )
    if out:
        out.report("pick_list", picks.sort("plate_id", "pick_no"))
        group_keys = ["plate_id", "well_row"]
        out.report(
            "samples_per_row",
            count_rows_by_group(picks, group_keys, "samples").sort(*group_keys),
        )
    return picks


def resequencing_list(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    pattern: str = "T[0-9]+(1|2|3)-",
) -> DataFrame:
    """List samples whose location contains a match for ``pattern``, ranked by tag across plates.

    Writes one report sorted by tag and another sorted by plate, row and column.
    """
    matched = read_table(spark, source, "roster").filter(matches("plate", pattern))
    report_columns = "tag lineage plate plate_id well_row well_col".split()
    samples = build_ranked_listing(
        with_plate_positions(matched), report_columns, ["tag"]
    )
    if out:
        out.report("resequencing_by_tag", samples.sort("rank_no"))
        with_sort_key = samples.withColumn("number", col("well_col").try_cast("int"))
        by_well = sort_by_keys(
            with_sort_key, "plate_id", "well_row", "number", "row_id"
        ).drop("number")
        out.report("resequencing_by_well", by_well)
    return samples


def reconcile_plates(spark: SparkSession, source: str) -> DataFrame:
    """Check that each sampled animal's roster location matches the well on its plate sheet."""
    locations = with_plate_positions(read_all_animals(spark, source))
    return plates.reconcile_sample_locations(
        _read_plate_samples(spark, source), locations
    )
