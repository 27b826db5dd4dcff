"""Decode plate sample sheets from XLSX workbooks on the executors."""

import io
import sys
import zlib
from collections.abc import Iterator
from xml.etree.ElementTree import ParseError
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from cagebook.schemas import PLATE_HEADERS
from cagebook.sources import xlsx
from cagebook.sources.files import ParseResult, spread

# Pickle the decoder by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(xlsx)

HEADER_ROW = 1
REQUIRED_HEADERS = ["Plate", "Row", "Column", "Tag"]

# Exceptions raised by a corrupt archive, XML part or cell.
CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ParseError,
    ExpatError,
    LookupError,
    ValueError,
)

_DECODED_ROW_SCHEMA = pa.schema(
    [("path", pa.string()), ("sheet_row", pa.int64())]
    + [(name, pa.string()) for name in [*PLATE_HEADERS, "reason"]]
)


def _parse_sheet_rows(content: bytes) -> list[dict]:
    try:
        rows = dict(xlsx.iter_first_tab_rows(ZipFile(io.BytesIO(content))))
    except CORRUPT_WORKBOOK_ERRORS as error:
        return [{"reason": f"unreadable workbook: {error}"}]

    column_by_header = {}
    for column, header in sorted(rows.pop(HEADER_ROW, {}).items()):
        column_by_header.setdefault(header, column)
    if missing_headers := [
        header for header in REQUIRED_HEADERS if header not in column_by_header
    ]:
        return [{"reason": f"no header {', '.join(missing_headers)}"}]
    column_by_field = {
        name: next(
            (
                column_by_header[header]
                for header in headers
                if header in column_by_header
            ),
            None,
        )
        for name, headers in PLATE_HEADERS.items()
    }

    records = [{"sheet_row": HEADER_ROW}]
    for row_number, cells in rows.items():
        if record := {
            name: cells[column]
            for name, column in column_by_field.items()
            if column in cells
        }:
            records.append(record | {"sheet_row": row_number})
    return records


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            records = [
                record | {"path": path} for record in _parse_sheet_rows(content.as_py())
            ]
            yield pa.RecordBatch.from_pylist(records, _DECODED_ROW_SCHEMA)


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode the first tab of each workbook into rows of string cells.

    A valid workbook yields a blank placeholder row for its header plus each non-empty data row.
    A rejected workbook yields a single row with the ``reason``, so a bad file never fails the job.
    """
    return spread(files_df.select("path", "content")).mapInArrow(
        _decode_batches, from_arrow_schema(_DECODED_ROW_SCHEMA)
    )


def split_samples_and_rejects(decoded_df: DataFrame) -> ParseResult:
    """Split decoded rows into sample rows and rejected workbooks."""
    return ParseResult(
        rows=decoded_df.filter(col("sheet_row") > HEADER_ROW).drop("reason"),
        rejects=decoded_df.filter(col("reason").isNotNull()).select("path", "reason"),
    )


def to_plate_samples(decoded_df: DataFrame) -> DataFrame:
    """Map valid rows to the ``plate_samples`` schema; placeholder rows preserve unused plates."""
    return decoded_df.filter(col("reason").isNull()).select(
        col("sheet_row").alias("row_id"),
        col("path").alias("source_file"),
        *PLATE_HEADERS,
    )
