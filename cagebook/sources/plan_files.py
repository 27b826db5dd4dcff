"""Parse breeding plan files: tab-separated, unquoted, one mating per line."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    col,
    get,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    when,
)

from cagebook.functions.dates import parse_date
from cagebook.functions.text import ColumnOrName, contains, null_if_empty
from cagebook.schemas import PLAN_HEADERS
from cagebook.sources.files import ParseResult

# Path substrings that identify plans for first-choice (1) and reserve (2) matings.
TIER_PATH_MARKERS = {1: "compositions1", 2: "compositions2"}
FIRST_CHOICE_TIER = 1
RESERVE_TIER = 2

# "<lineage>-<date>" is either the plan's directory name or its file name prefix.
PLAN_PATH_PATTERN = "^Breedings/([^/-]+)-([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{6})[/_]"


def plan_lineage(path: ColumnOrName) -> Column:
    return null_if_empty(regexp_extract(path, PLAN_PATH_PATTERN, 1))


def plan_date(path: ColumnOrName) -> Column:
    """Parse the yyyy-MM-dd or yyMMdd date in a plan's path."""
    date_str = regexp_extract(path, PLAN_PATH_PATTERN, 2)
    return parse_date(regexp_replace(date_str, r"^(\d\d)(\d\d)(\d\d)$", "20$1-$2-$3"))


def extract_plan_tiers(path: ColumnOrName) -> Column:
    """Return the tiers found in a plan's path, highest priority first."""
    tiers = [
        when(contains(path, marker), tier) for tier, marker in TIER_PATH_MARKERS.items()
    ]
    return array_compact(array(*tiers))


def parse_plan_files(files_df: DataFrame, on_date: date | None = None) -> ParseResult:
    """Parse the matings from all plan files, or only from those dated ``on_date``.

    Rows contain ``path``, ``mating_no`` and the raw values of the three roles, mapped by header.
    Files missing the male header are rejected.
    """
    if on_date is not None:
        files_df = files_df.filter(plan_date("path") == on_date)
    lines = split(make_valid_utf8("content"), "\r?\n")
    with_header_df = files_df.select("path", lines.alias("lines")).withColumn(
        "header", split(get("lines", 0), "\t")
    )
    is_plan = array_contains("header", PLAN_HEADERS["male"])

    mating_lines = F.filter("lines", lambda line, index: (index > 0) & (line != ""))
    cells = transform(mating_lines, lambda line: split(line, "\t"))
    matings_df = (
        with_header_df.filter(is_plan)
        .select("path", "header", posexplode(cells).alias("index", "cells"))
        .select(
            "path",
            (col("index").cast("bigint") + 1).alias("mating_no"),
            *(
                get(
                    "cells", array_position("header", header_name).cast("int") - 1
                ).alias(role)
                for role, header_name in PLAN_HEADERS.items()
            ),
        )
    )
    is_empty = col("lines") == lit([""])
    reason = when(is_empty, "empty file").otherwise(f"no header {PLAN_HEADERS['male']}")
    return ParseResult(
        matings_df,
        with_header_df.filter(~is_plan).select("path", reason.alias("reason")),
    )
