"""Test helpers for building small inputs and reading job outputs."""

import csv
import io
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from typing import NamedTuple
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cagebook.schemas import TABLE_SCHEMAS

REPORT_DATE = date(2021, 12, 15)
# Disable automatic broadcast joins so small tables use the same join strategy as large ones.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    fields = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(fields))


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_table(base_dir: Path, name: str, rows, part: int | None = None) -> None:
    """Write a table as a single Parquet file, or add a numbered part file to its directory."""
    path = base_dir / f"{name}.parquet"
    if part is not None:
        path /= f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(TABLE_SCHEMAS[name], rows), path)


def unpack_files(base_dir: Path, files) -> None:
    """Write each row's ``content`` to its ``path`` and set the file's modification time."""
    for file in files:
        path = base_dir / file["path"]
        content = file["content"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        os.utime(path, (file["modified_at"].timestamp(),) * 2)


def make_numbered_rows(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts with a sequential ``row_id`` starting at 1."""
    return [
        {"row_id": row_id} | dict(zip(columns.split(), row))
        for row_id, row in enumerate(rows, 1)
    ]


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def bag(rows) -> Counter:
    """Return the rows as a multiset of tuples, for order-insensitive comparison."""
    rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(row.values() if isinstance(row, dict) else row) for row in rows
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, populated on exit, of the plans of all actions and writes in the block.

    Blocks in other threads are distinguished by job description. Streaming queries set their own
    description, so their micro-batches are captured by every block that is open at the time.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    start_offset = status_store.executionsCount()
    job_description = f"watched {uuid.uuid4()}"
    spark.sparkContext.setJobDescription(job_description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    executions = status_store.executionsList(start_offset, 2**30).iterator()
    while executions.hasNext():
        execution = executions.next()
        if (
            description := execution.description()
        ) == job_description or "watched" not in description:
            plans.append(execution.physicalPlanDescription())


class StageMetrics(NamedTuple):
    tasks: int
    rows_received: int
    rows_shuffled: int
    rows_read: int


@contextmanager
def executed_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list, populated on exit, of the metrics of every stage executed in the block."""
    sc = spark.sparkContext
    job_group = str(uuid.uuid4())
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    status_store = spark._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages from the status store first, even recent ones.
    retained_stage_ids = filter(
        tracker.getStageInfo,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    for stage in map(status_store.lastStageAttempt, retained_stage_ids):
        if num_tasks := stage.numCompleteTasks():
            row_counts = (
                stage.shuffleReadRecords(),
                stage.shuffleWriteRecords(),
                stage.inputRecords(),
            )
            stages.append(StageMetrics(num_tasks, *row_counts))


def rows_shuffled(stages: list[StageMetrics]) -> int:
    return sum(stage.rows_shuffled for stage in stages)


def read_report(report_dir: Path | str, sep: str = "\t") -> list[dict]:
    """Read the rows of all part files, in file name order."""
    rows = []
    for part in sorted(Path(report_dir).glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file, delimiter=sep)
    return rows


def build_workbook(
    rows_xml: str, *, styles: str = "", shared: str = "", settings: str = ""
) -> bytes:
    """Build an XLSX workbook whose first tab is stored in ``sheet2.xml``."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    rels = {
        "first": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "second": ("worksheet", "worksheets/sheet1.xml"),
        "styles": ("styles", "styles.xml"),
        "shared": ("sharedStrings", "sharedStrings.xml"),
    }
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{rels_namespace}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in rels.items()
    )
    parts = {
        "[Content_Types].xml": "<Types/>",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rels_namespace}">{settings}<sheets>'
            '<sheet name="samples" sheetId="2" r:id="first"/>'
            '<sheet name="layout" sheetId="1" r:id="second"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/><drawing/></worksheet>",
        "xl/worksheets/sheet2.xml": (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        ),
        "xl/styles.xml": f"<styleSheet {main_xmlns}>{styles}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_rows_xml(*rows: str) -> str:
    """Build row XML from comma-separated values, as inline strings without cell references."""
    format_cell = '<c t="inlineStr"><is><t>{}</t></is></c>'.format
    return "".join(
        f"<row>{''.join(map(format_cell, row.split(',')))}</row>" for row in rows
    )
