"""Read a roster from delimited files of any size, each with its own header and title lines.

Files are split across tasks, and a task cannot tell whether its split starts inside a quoted cell.
The ending quote state is therefore computed for both possible starting states, first for each line
containing a quote and then for each split. A scan over the per-split summaries identifies the
multiline records. All other lines are already complete records and need no shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lag,
    last,
    lead,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    nullifzero,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    url_decode,
    when,
)

from cagebook.filesystem import escape_glob
from cagebook.functions.text import null_if_empty
from cagebook.operators.joins import skew_join, union_by_name
from cagebook.operators.ranking import add_row_numbers
from cagebook.operators.sifting import split_by_bloom_filter
from cagebook.schemas import ROSTER_HEADERS
from cagebook.sinks.scratch import materialize, release_materialized
from cagebook.sources.dialect import TOO_MANY_CELLS_REASON, Dialect
from cagebook.sources.files import ParseResult, list_skipped_files

REQUIRED_COLUMNS = ["tag", "cage"]

# Size of the row_id range reserved for each file split.
_LINES_PER_SPLIT = 1 << 33
_SPLIT_KEY = ["path", "offset"]
_LINE_KEY = ["path", "line_no"]


def read_roster_text(
    spark: SparkSession,
    source: str,
    sep: str = "\t",
    skip_lines: int = 0,
    headers: Mapping[str, str] = ROSTER_HEADERS,
) -> ParseResult:
    """Read the columns in ``headers`` as strings, with a ``row_id`` that increases in file order.

    Columns are matched by header, falling back to the column name. Empty lines are skipped, but
    records of empty cells are kept. Rejects are files missing the tag or cage header, empty files,
    hidden files, and records with more cells than their header.
    """
    dialect = Dialect(sep)
    records_df = _read_records(spark, source, dialect, skip_lines)

    def find_column_index(name: str) -> Column:
        positions = (
            nullifzero(array_position("titles", title))
            for title in (headers[name], name)
        )
        return coalesce(*positions).cast("int") - 1

    missing_headers = concat_ws(
        ", ",
        *(when(find_column_index(c).isNull(), headers[c]) for c in REQUIRED_COLUMNS),
    )
    header = when(col("line_no") >= skip_lines, struct("row_id", "record"))
    file_headers_df = materialize(
        records_df.filter(col("line_no").isin(0, skip_lines))
        .groupBy("path")
        .agg(F.min(header).alias("header"))
        .withColumn("titles", dialect.cells(col("header.record")))
        .select(
            "path",
            col("header.row_id").alias("header_id"),
            size("titles").alias("width"),
            array(*map(find_column_index, headers)).alias("places"),
            concat(lit("no header "), null_if_empty(missing_headers)).alias("reason"),
        )
    )
    body_df = skew_join(
        records_df, file_headers_df.filter(col("reason").isNull()), ["path"]
    ).filter((col("row_id") > col("header_id")) & (col("record") != ""))
    has_extra_cells = dialect.has_more_cells(col("record"), col("width"))
    column_exprs = [
        f"nullif(get(cells, places[{i}]), '') AS {name}"
        for i, name in enumerate(headers)
    ]
    valid_df = body_df.filter(~has_extra_cells).withColumn(
        "cells", dialect.cells(col("record"))
    )

    skip_reason = when(col("length") == 0, "empty file").otherwise("hidden name")
    rejects_df = union_by_name(
        list_skipped_files(spark, source).select("path", skip_reason.alias("reason")),
        file_headers_df.select("path", "reason").dropna(),
        body_df.filter(has_extra_cells).select(
            "path", lit(TOO_MANY_CELLS_REASON).alias("reason"), "record"
        ),
    )
    return ParseResult(valid_df.selectExpr("row_id", *column_exprs), rejects_df)


def _read_records(
    spark: SparkSession, source: str, dialect: Dialect, skip_lines: int
) -> DataFrame:
    """Read each ``record`` or title line with ``path``, ``row_id`` and 0-based first ``line_no``."""
    raw_df = spark.read.text(
        escape_glob(source), lineSep="\n", recursiveFileLookup=True
    )
    lines_df = materialize(
        raw_df.select(
            url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
                "path"
            ),
            col("_metadata.file_block_start").alias("offset"),
            monotonically_increasing_id().alias("line"),
            make_valid_utf8("value").alias("text"),
        )
    )
    file_window = Window.partitionBy("path").orderBy("offset")
    splits_df = (
        lines_df.groupBy(*_SPLIT_KEY)
        .agg(F.min("line").alias("first_line"), count("*").alias("size"))
        .withColumn("lines_before", _exclusive_running_sum(col("size"), file_window))
    )
    index_in_split = col("line") - col("first_line")
    numbered_df = skew_join(
        lines_df,
        add_row_numbers(splits_df, _SPLIT_KEY, "split_no", start=0),
        _SPLIT_KEY,
    ).select(
        *_SPLIT_KEY,
        (col("lines_before") + index_in_split).alias("line_no"),
        (col("split_no") * _LINES_PER_SPLIT + index_in_split + 1).alias("row_id"),
        "text",
    )
    multiline_df = _find_multiline_record_lines(
        numbered_df.filter(col("line_no") >= skip_lines), dialect
    )
    candidates_df, single_line_df = split_by_bloom_filter(
        numbered_df, multiline_df.select(_LINE_KEY)
    )

    record_text = array_join(
        sort_array(collect_list(struct("row_id", "text")))["text"], "\n"
    )
    # Force a sort-merge join: every row repeats its path, so even data that is small on disk is
    # too large to broadcast.
    reassembled_df = materialize(
        skew_join(candidates_df, multiline_df.hint("merge"), _LINE_KEY, "left")
        .groupBy("path", coalesce("first_no", "line_no").alias("line_no"))
        .agg(F.min("row_id").alias("row_id"), record_text.alias("text"))
    )
    release_materialized(multiline_df)
    record = regexp_replace("text", r"\r\z", "").alias("record")
    return union_by_name(single_line_df, reassembled_df).select(
        *_LINE_KEY, "row_id", record
    )


def _find_multiline_record_lines(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Map each line (``path``, ``line_no``) of a multiline record to the record's ``first_no``."""
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line_no")
    file_window = Window.partitionBy("path").orderBy("offset")
    quoted_df = lines_df.filter(col("text").contains('"')).select(
        *_SPLIT_KEY,
        "line_no",
        dialect.ends_inside_cell(col("text")).alias("if_outside"),
        dialect.ends_inside_cell(concat(lit('"'), "text")).alias("if_inside"),
    )
    quoted_df = materialize(
        _accumulate_quote_state(
            quoted_df.filter("if_outside OR NOT if_inside"), split_window
        )
    )
    split_summaries_df = quoted_df.groupBy(*_SPLIT_KEY).agg(
        *(
            max_by(state_col, "line_no").alias(state_col)
            for state_col in ("if_outside", "if_inside")
        )
    )
    start_states_df = _accumulate_quote_state(split_summaries_df, file_window).select(
        *_SPLIT_KEY,
        lag("if_outside", default=False).over(file_window).alias("starts_inside"),
    )

    # Boundary lines alternate between opening and closing a multiline record.
    ends_inside = when(col("starts_inside"), col("if_inside")).otherwise(
        col("if_outside")
    )
    boundaries_df = (
        quoted_df.join(start_states_df, _SPLIT_KEY)
        .withColumn("opens", ends_inside)
        .withColumn(
            "was_open", coalesce(lag("opens").over(split_window), "starts_inside")
        )
        .filter(col("opens") != col("was_open"))
    )
    first_boundary_df = boundaries_df.groupBy(*_SPLIT_KEY).agg(
        F.min("line_no").alias("first_turn")
    )
    next_boundary_df = first_boundary_df.select(
        *_SPLIT_KEY, lead("first_turn").over(file_window).alias("later_turn")
    )
    # An unclosed quote is literal text. It has no closing boundary, so its range yields no rows.
    line_range = sequence("first_no", "last_no")
    multiline_df = materialize(
        boundaries_df.join(next_boundary_df, _SPLIT_KEY)
        .withColumn(
            "last_no", coalesce(lead("line_no").over(split_window), "later_turn")
        )
        .filter("opens")
        .withColumnRenamed("line_no", "first_no")
        .select("path", explode(line_range).alias("line_no"), "first_no")
    )
    release_materialized(quoted_df)
    return multiline_df


def _accumulate_quote_state(transitions_df: DataFrame, order: WindowSpec) -> DataFrame:
    """Make the quote state transitions cumulative over the window ``order``.

    ``if_outside`` and ``if_inside`` say whether a transition ends inside a quoted cell when it
    starts outside or inside one. Each transition preserves, toggles or resets the state, so the
    result depends only on the last reset and the number of toggles since.
    """
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    is_swapped = col("is_swapped")
    last_reset = last(
        when(if_outside == if_inside, if_outside != is_swapped), ignorenulls=True
    ).over(order)
    initial_states = {"if_outside": False, "if_inside": True}
    return transitions_df.withColumn(
        "is_swapped", count_if(if_outside & ~if_inside).over(order) % 2 == 1
    ).withColumns(
        {
            name: coalesce(last_reset, lit(state)) != is_swapped
            for name, state in initial_states.items()
        }
    )


def _exclusive_running_sum(value: Column, order: WindowSpec) -> Column:
    return F.sum(value).over(order) - value
