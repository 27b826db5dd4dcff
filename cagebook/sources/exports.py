"""Parse exported spreadsheet tabs, each with its own header, column order and title lines.

Spark's CSV reader maps the columns of all files by position, so the files are parsed with SQL
functions instead. Each file is read as a single value by one task, which numbers its records
without a shuffle. Use ``sources.delimited`` for rosters too large for that.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    arrays_zip,
    col,
    concat,
    exists,
    format_string,
    get,
    greatest,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    size,
    transform,
    when,
)

from cagebook.schemas import ROSTER_COLUMNS, ROSTER_HEADERS
from cagebook.sources.dialect import TOO_MANY_CELLS_REASON, Dialect
from cagebook.sources.files import ParseResult

LIVE_TAB = "Live"
REQUIRED_HEADERS = ["Tag", "Cage"]

_SHEET_AND_TAB_PATTERN = r"/([^/]*) - ([^/]*)[.][ct]sv\z"


def with_sheet_and_tab(files_df: DataFrame) -> DataFrame:
    """Add ``sheet`` and ``tab`` from a ``<sheet> - <tab>.tsv`` file name, or nulls if no match."""
    matches_pattern = col("path").rlike(_SHEET_AND_TAB_PATTERN)
    return files_df.withColumns(
        {
            "sheet": when(
                matches_pattern, regexp_extract("path", _SHEET_AND_TAB_PATTERN, 1)
            ),
            "tab": when(
                matches_pattern, regexp_extract("path", _SHEET_AND_TAB_PATTERN, 2)
            ),
        }
    )


def filter_live_tabs(files_df: DataFrame) -> DataFrame:
    """Keep only exports of live tabs and add their source ``sheet``."""
    return with_sheet_and_tab(files_df).filter(col("tab") == LIVE_TAB).drop("tab")


def parse_exports(
    files_df: DataFrame,
    sep: str | None = None,
    skip_lines: int | None = None,
    store: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> ParseResult:
    """Parse export files into string columns, mapped to the roster schema by header.

    ``sep`` defaults to a comma for ``.csv`` files and a tab otherwise. ``skip_lines``, the number
    of title lines above the header, defaults to the column of that name if ``files_df`` has one.

    Rows contain ``path``, ``record_no`` and the roster columns; blank records are dropped. Rejects
    are files that are not rosters and records with more cells than their header. When using both
    outputs, pass ``materialize`` as ``store`` so that the files are parsed only once.
    """
    dialect = Dialect(sep)
    use_skip_lines_col = skip_lines is None and "skip_lines" in files_df.columns
    body = _strip_bom_and_title(
        col("skip_lines") if use_skip_lines_col else lit(skip_lines or 0)
    )
    with_header_df = (
        files_df.select("path", body.alias("body"))
        .withColumn("header", dialect.cells(dialect.first_record("body")))
        .withColumn("absent", array_except(lit(REQUIRED_HEADERS), "header"))
    )
    # Avoid filtering on the header: predicate pushdown would parse every file a second time.
    is_roster = size("absent") == 0
    parsed_df = with_header_df.select(
        "path",
        when(is_roster, dialect.later_records("body")).alias("records"),
        when(col("body") == "", "empty file")
        .when(~is_roster, concat(lit("no header "), array_join("absent", ", ")))
        .alias("fault"),
        size("header").alias("width"),
        transform(
            lit(list(ROSTER_HEADERS.values())),
            lambda header_name: array_position("header", header_name).cast("int") - 1,
        ).alias("places"),
    )
    exploded_df = store(_explode_records_and_rejects(parsed_df, dialect))
    return ParseResult(
        exploded_df.dropna(subset=["record_no"]).drop("reason", "record"),
        exploded_df.dropna(subset=["reason"]).select("path", "reason", "record"),
    )


def _strip_bom_and_title(num_title_lines: Column) -> Column:
    """Return the file content without its byte order mark and title lines."""
    prefix_pattern = format_string(
        r"^\x{FEFF}?(?:[^\n]*+\n?){0,%d}+", greatest(num_title_lines, lit(0))
    )
    return regexp_replace("content", prefix_pattern, "")


def _explode_records_and_rejects(parsed_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Explode each file so row n holds its n-th valid record and n-th reject, where present."""

    def is_valid_record(cells: Column) -> Column:
        has_value = exists("places", lambda index: get(cells, index) != "")
        return (size(cells) <= col("width")) & has_value

    valid_records = F.filter("all_cells", is_valid_record).alias("cells")
    rejected_records = F.filter(
        "records", lambda _, i: size(col("all_cells")[i]) > col("width")
    )
    exploded_pairs = posexplode_outer(
        arrays_zip(valid_records, rejected_records.alias("record"))
    ).alias("index", "line")
    column_exprs = [
        f"nullif(get(line.cells, places[{i}]), '') AS {c}"
        for i, c in enumerate(ROSTER_COLUMNS)
    ]
    return (
        parsed_df.withColumn("all_cells", transform("records", dialect.cells))
        .select("path", "places", "fault", exploded_pairs)
        .selectExpr(
            "path",
            "if(line.cells IS NULL, NULL, index + 1L) AS record_no",
            *column_exprs,
            f"if(line.record IS NULL, fault, '{TOO_MANY_CELLS_REASON}') AS reason",
            "line.record",
        )
    )
