"""Samples on 96-well plates. ``sheet_rows`` are sample-sheet rows; each ``source_file`` is a plate."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    lit,
    lower,
    min_by,
    size,
    split,
    when,
)

from cagebook.functions import wells
from cagebook.functions.tags import clean_tag, add_tag_prefix, tag_label
from cagebook.functions.text import (
    all_null,
    is_full_match,
    null_if_empty,
    trim_whitespace,
)
from cagebook.functions.wells import OFF_GRID, WELL_COLUMNS, WELL_ROWS, WELLS_PER_PLATE
from cagebook.operators.joins import (
    skew_join,
    union_by_name,
    with_group_totals,
    with_match_flag,
)
from cagebook.operators.ranking import add_row_numbers
from cagebook.operators.sifting import split_by_bloom_filter
from cagebook.schemas import PLATE_COLUMNS, COLUMN_PRESETS

# Sample-sheet placeholders for an unknown lineage and an unused well.
NO_LINEAGE = "--"
EMPTY_WELL = "empty"

WELL_KEY = ["source_file", "well_row", "well_col", "row_id"]
WELL_ORDER = ["source_file", "well_col", "well_row", "row_id"]
SAMPLE_LIST_COLUMNS = [
    *WELL_KEY,
    "plate_id",
    "tag_label",
    "lineage",
    "off_grid",
    "duplicate_well",
]


def _add_missing_columns(sheet_rows: DataFrame) -> DataFrame:
    missing_cols = [
        column for column in PLATE_COLUMNS if column not in sheet_rows.columns
    ]
    return sheet_rows.select(
        "*", *(lit(None).cast("string").alias(column) for column in missing_cols)
    )


def _normalize_samples(sheet_rows: DataFrame) -> DataFrame:
    parents = col("_parents")
    return (
        _add_missing_columns(sheet_rows)
        .withColumns(
            {
                "well_col": wells.padded_col("well_col"),
                "lineage": coalesce("lineage", "strain", lit(NO_LINEAGE)),
                "_parents": split(lower("parents"), "x"),
            }
        )
        .withColumns(
            {
                "father": null_if_empty(trim_whitespace(get(parents, 0))),
                "mother": null_if_empty(trim_whitespace(get(parents, 1))),
                "parents_invalid": parents.isNotNull() & (size(parents) != 2),
                "tag_label": tag_label("tag"),
                "plate": concat("plate_id", lit("-"), "well_row", "well_col"),
                "info": concat_ws("\n", "tag", "lineage"),
                "well_no": wells.well_number("well_row", "well_col"),
            }
        )
        .drop("_parents", "strain")
    )


def clean_samples(sheet_rows: DataFrame) -> DataFrame:
    """Drop blank rows, pad well columns, split parents, and add labels and locations."""
    return _normalize_samples(
        _add_missing_columns(sheet_rows).filter(~all_null(PLATE_COLUMNS))
    )


def complete_plates(sheet_rows: DataFrame) -> DataFrame:
    """Return every sample and unused well, with ``off_grid`` and ``duplicate_well`` flags."""
    is_off_grid = col("well_no") == OFF_GRID
    samples = with_group_totals(
        clean_samples(sheet_rows), ["source_file", "well_no"], _sharing=count("*")
    ).withColumns(
        {
            "off_grid": is_off_grid,
            "duplicate_well": ~is_off_grid & (col("_sharing") > 1),
        }
    )

    # The collect_set is bounded: a plate has at most 97 well numbers, however long its sheet is.
    unused_well_numbers = array_except(
        wells.well_numbers_from(lit(0)), collect_set("well_no")
    )
    empty_wells = (
        _normalize_samples(sheet_rows)
        .groupBy("source_file")
        .agg(F.min("plate_id").alias("plate_id"), unused_well_numbers.alias("well_no"))
        .withColumn("well_no", explode("well_no"))
        .withColumns(wells.well_at("well_no"))
        .withColumns({"off_grid": lit(False), "duplicate_well": lit(False)})
    )
    return union_by_name(samples.drop("_sharing"), empty_wells)


def to_roster_rows(completed_plates: DataFrame) -> DataFrame:
    """Project completed plates onto the roster's fifteen columns, filling nulls with empty strings."""
    columns = COLUMN_PRESETS["master"]
    return (
        completed_plates.withColumn("genotyping_library", lit(""))
        .select(*WELL_KEY, *columns)
        .fillna("", subset=columns)
    )


def _pivot_well_columns(
    df: DataFrame, keys: Sequence[str], value_cols_by_prefix: Mapping[str, str]
) -> DataFrame:
    """Pivot each value column into twelve ``<prefix>NN`` columns, using each well's first row."""

    def first_value_in_well(value_col: str, well_col: str) -> Column:
        return min_by(value_col, when(col("well_col") == well_col, col("row_id")))

    return df.groupBy(*keys, "well_row").agg(
        *(
            first_value_in_well(value_col, well_col).alias(prefix + well_col)
            for prefix, value_col in value_cols_by_prefix.items()
            for well_col in WELL_COLUMNS
        )
    )


def build_plate_layouts(sheet_rows: DataFrame) -> DataFrame:
    """Build an 8 x 12 grid of labels for each plate. A shared well shows its first sample."""
    on_grid = _normalize_samples(sheet_rows).filter(col("well_row").isin(WELL_ROWS))
    all_well_rows = (
        sheet_rows.select("source_file")
        .distinct()
        .withColumn("well_row", explode(lit(WELL_ROWS)))
    )
    grid = _pivot_well_columns(
        union_by_name(on_grid, all_well_rows), ["source_file"], {"c": "info"}
    )
    return grid.fillna(EMPTY_WELL)


def count_samples_per_well(sheet_rows: DataFrame) -> DataFrame:
    """Count the ``samples`` in each used well, grouping off-grid ones under one well number."""
    return (
        clean_samples(sheet_rows)
        .groupBy("source_file", "well_no")
        .agg(count("*").alias("samples"))
    )


def shared_wells(sheet_rows: DataFrame) -> DataFrame:
    """Return the wells that hold more than one sample."""
    return (
        count_samples_per_well(sheet_rows)
        .filter((col("well_no") != OFF_GRID) & (col("samples") > 1))
        .withColumns(wells.well_at("well_no"))
        .select("source_file", "well_row", "well_col", "samples")
    )


def plate_counts(completed_plates: DataFrame) -> DataFrame:
    """Count the samples, off-grid samples, empty wells and shared wells of each plate."""
    return completed_plates.groupBy("source_file").agg(
        count("row_id").alias("samples"),
        count_if("off_grid").alias("off_grid"),
        count_if(col("row_id").isNull()).alias("empty_wells"),
        count_distinct(when(col("duplicate_well"), col("well_no"))).alias(
            "shared_wells"
        ),
        count("*").alias("list_rows"),
    )


def build_location_map(roster_with_positions: DataFrame) -> DataFrame:
    """Pivot the tags and locations of roster rows into a grid by plate and well."""
    on_grid = roster_with_positions.withColumn(
        "well_col", wells.padded_col(wells.strip_leading_zeros("well_col"))
    ).filter(col("well_row").isin(WELL_ROWS) & col("well_col").isin(WELL_COLUMNS))
    return _pivot_well_columns(
        on_grid, ["plate_id"], {"tag_": "tag", "plate_": "plate"}
    )


def assign_to_new_plates(animals: DataFrame) -> DataFrame:
    """Assign animals to wells of new plates in ``row_id`` order, padding with empty wells."""
    assigned = add_row_numbers(animals, ["row_id"], "_slot", start=0)
    animal_count = count("*")
    empty_slots = (
        assigned.agg(
            (animal_count % WELLS_PER_PLATE).alias("_used"),
            animal_count.alias("_taken"),
        )
        .filter(col("_used") > 0)
        .withColumn("_well", explode(wells.well_numbers_from(col("_used"))))
        .select((col("_taken") - col("_used") + col("_well")).alias("_slot"))
    )
    slot = col("_slot")
    return (
        union_by_name(assigned, empty_slots)
        .withColumn("plate_no", floor(slot / WELLS_PER_PLATE) + 1)
        .withColumns(wells.well_at(slot % WELLS_PER_PLATE))
        .sort("_slot")
        .select("plate_no", "well_row", "well_col", *animals.columns)
    )


def assign_pick_order(roster_with_positions: DataFrame) -> DataFrame:
    """Number the roster rows that have a well as ``pick_no``, in row-major order per plate."""
    col_number = when(
        is_full_match("well_col", "[0-9]{1,9}"), col("well_col").cast("int")
    )
    samples = roster_with_positions.dropna(subset=["well_row"]).select(
        "row_id",
        "plate_id",
        "well_row",
        "well_col",
        add_tag_prefix("tag").alias("tag_label"),
        "lineage",
        col_number.alias("_col_number"),
    )
    sort_keys = ["well_row", "_col_number", "row_id"]
    return add_row_numbers(samples, sort_keys, "pick_no", within=["plate_id"]).drop(
        "_col_number"
    )


def reconcile_sample_locations(
    sheet_rows: DataFrame, roster_with_positions: DataFrame
) -> DataFrame:
    """Compare each tagged sample's well with the roster's and report the result as ``verdict``."""
    samples = sheet_rows.select(
        "row_id",
        clean_tag("tag").alias("tag_clean"),
        "plate_id",
        wells.format_well_position("well_row", "well_col").alias("position"),
    ).dropna(subset=["tag_clean"])
    # Prefilter the roster, since only the rows of sampled animals can affect a verdict.
    maybe_sampled, _ = split_by_bloom_filter(
        roster_with_positions, samples.select("tag_clean")
    )
    counts_per_tag = maybe_sampled.groupBy("tag_clean").agg(
        count("*").alias("roster_rows"), count("plate").alias("locations")
    )
    # Compare wells first, so that the position columns can be pruned before the second join.
    flagged = with_match_flag(
        samples, maybe_sampled.select("tag_clean", "plate_id", "position"), "agrees"
    )
    compared = skew_join(flagged, counts_per_tag, ["tag_clean"], "left").fillna(
        {"roster_rows": 0}
    )
    verdict = (
        when(col("roster_rows") == 0, "not_in_roster")
        .when(col("agrees"), "agrees")
        .when(col("locations") == 0, "unrecorded")
        .otherwise("differs")
    )
    return compared.select(
        "row_id", "tag_clean", "roster_rows", verdict.alias("verdict")
    )
