"""Ingestion jobs that load a colony's raw files into the input tables for other jobs.

Each job writes its table to the output directory, which can then be used as a ``source``.
Unparseable input is written to ``rejected_<table>``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cagebook.operators.ranking import add_row_numbers
from cagebook.schemas import ARCHIVE_HEADERS, PLATE_COLUMNS, ROLES, ROSTER_HEADERS
from cagebook.sinks.output import Output
from cagebook.sinks.scratch import materialize
from cagebook.sources.delimited import read_roster_text
from cagebook.sources.files import PLAN_FILES, WORKBOOKS
from cagebook.sources.plan_files import parse_plan_files
from cagebook.sources.workbooks import decode_workbooks, split_samples_and_rejects

_TAB_HEADERS = {"roster": ROSTER_HEADERS, "roster_archive": ARCHIVE_HEADERS}


def _number_in_load_order(lines: DataFrame, position_col: str) -> DataFrame:
    numbered_df = add_row_numbers(lines, ["path", position_col], "row_id")
    return numbered_df.withColumnRenamed("path", "source_file")


def _write_table_and_rejects(
    out: Output | None, table: str, rows: DataFrame, rejects: DataFrame
) -> DataFrame:
    if not out:
        return rows
    out.table(f"rejected_{table}", rejects)
    return out.table(f"{table}.parquet", rows)


def load_roster(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    sep: str = "\t",
    skip_lines: int = 0,
    table: str = "roster",
) -> DataFrame:
    """Load ``roster`` or ``roster_archive`` from a delimited file or a directory of them.

    Files may be of any size. If all input is rejected, for example because the separator is wrong,
    raises ``ValueError`` and leaves any existing table unchanged.
    """
    if table not in _TAB_HEADERS:
        raise ValueError(
            f"unknown table {table!r}; choose from {', '.join(_TAB_HEADERS)}"
        )
    rows_df, rejects_df = read_roster_text(
        spark, source, sep, skip_lines, _TAB_HEADERS[table]
    )
    if rows_df.isEmpty() and (reject := rejects_df.first()):
        raise ValueError(
            f"no roster with the separator {sep!r} in {reject.path}: {reject.reason}"
        )
    return _write_table_and_rejects(out, table, rows_df, rejects_df)


def load_breeding_plans(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Load ``breeding_plans`` from plan files, with one row per mating and raw tag values."""
    matings_df, rejects_df = parse_plan_files(PLAN_FILES.read(spark, source))
    plans_df = _number_in_load_order(matings_df, "mating_no").select(
        "row_id", "source_file", *ROLES
    )
    return _write_table_and_rejects(
        out, "breeding_plans", plans_df.replace("", None, ROLES), rejects_df
    )


def load_plate_samples(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Load ``plate_samples`` from sample workbooks, with one row per non-empty worksheet row."""
    decoded_df = materialize(decode_workbooks(WORKBOOKS.read(spark, source)))
    rows_df, rejects_df = split_samples_and_rejects(decoded_df)
    samples_df = (
        _number_in_load_order(rows_df, "sheet_row")
        .withColumn("strain", lit(None).cast("string"))
        .select("row_id", "source_file", *PLATE_COLUMNS)
    )
    return _write_table_and_rejects(out, "plate_samples", samples_df, rejects_df)
