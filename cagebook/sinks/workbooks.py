"""Write workbooks with added tabs. Spark computes the rows; executors build and write the files."""

import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    first,
    isnull,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cagebook import filesystem
from cagebook.functions.text import any_of
from cagebook.operators.joins import union_by_name
from cagebook.sinks import xlsx
from cagebook.sinks.scratch import materialize
from cagebook.sources.workbooks import CORRUPT_WORKBOOK_ERRORS
from cagebook.task_files import write_file

# Pickle the writer by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(xlsx)

_WRITE_RESULT_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("added_rows", pa.int64()),
        ("size_bytes", pa.int64()),
        ("reason", pa.string()),
    ]
)


class Tab(NamedTuple):
    """A tab to add: rows for all workbooks keyed by ``source_file``, headers and sort order."""

    rows: DataFrame
    headers: Mapping[str, str]
    order: Sequence[str]


def save_with_tabs(
    files_df: DataFrame, tabs: Mapping[str, Tab], output_dir: str, initials: str
) -> DataFrame:
    """Add ``tabs`` to each workbook they have rows for and write the copy under ``output_dir``.

    Returns one result row per workbook, with a ``reason`` if it was too corrupt to modify. Each
    task holds the rows of one workbook at a time, which XLSX limits to about a million.
    """
    spark = files_df.sparkSession
    filesystem.make_directory(spark, output_dir)
    qualified_dir = filesystem.qualify_path(spark, output_dir)
    header_rows = {name: list(tab.headers.values()) for name, tab in tabs.items()}

    def write_workbook(workbook: dict) -> dict:
        new_tabs = {
            name: [header, *workbook[name]] for name, header in header_rows.items()
        }
        try:
            content = xlsx.add_tabs(workbook["content"], new_tabs, initials)
        except CORRUPT_WORKBOOK_ERRORS as error:
            return {"path": workbook["path"], "reason": f"unreadable workbook: {error}"}
        write_file(qualified_dir, workbook["path"], content)
        added_rows = sum(len(workbook[name]) for name in new_tabs)
        return {
            "path": workbook["path"],
            "added_rows": added_rows,
            "size_bytes": len(content),
        }

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            workbooks = (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))
            yield pa.RecordBatch.from_pylist(
                [write_workbook(workbook) for workbook in workbooks],
                _WRITE_RESULT_SCHEMA,
            )

    tab_rows_df = union_by_name(
        *(_to_sortable_structs(name, tab) for name, tab in tabs.items())
    )
    # Building a workbook is slow relative to its size, so AQE must not coalesce these partitions.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, files_df.rdd.getNumPartitions()
    )
    workbooks_df = (
        union_by_name(files_df.select("path", "content"), tab_rows_df)
        .repartition(num_partitions, "path")
        .groupBy("path")
        .agg(
            first("content", ignorenulls=True).alias("content"),
            *(sort_array(collect_list(name))["cells"].alias(name) for name in tabs),
        )
        .filter(any_of(size(name) > 0 for name in tabs))
    )
    return materialize(
        workbooks_df.mapInArrow(write_batches, from_arrow_schema(_WRITE_RESULT_SCHEMA))
    )


def _to_sortable_structs(name: str, tab: Tab) -> DataFrame:
    """Convert the tab's rows to structs that sort by ``tab.order``, nulls last."""
    sort_fields = [field for key in tab.order for field in (isnull(key), col(key))]
    row_struct = struct(*sort_fields, array(*tab.headers).alias("cells"))
    return tab.rows.select(col("source_file").alias("path"), row_struct.alias(name))
