"""Read input files as rows of ``path``, ``modified_at`` and ``content``.

Files of each kind are stored either individually in a directory or, when there are too many small
files, packed into a Parquet table. Both layouts produce the same rows, even for files that Spark's
readers skip: empty files and those whose name starts with a dot or an underscore.
"""

import sys
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, lit, substr

from cagebook import filesystem
from cagebook.sources.tables import (
    read_table,
    create_stream_reader,
    stream_table,
    table_path,
)
from cagebook.task_files import read_file

# Pickle this module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modificationTime": pa.timestamp("ms", "UTC"),
        "length": pa.int64(),
    }
)


class ParseResult(NamedTuple):
    """Successfully parsed rows, and rejected files or records with a ``reason``."""

    rows: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class FileKind:
    """A kind of input file, defined by its packed table name and root path prefix."""

    table: str
    root: str
    is_text: bool

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the packed table in ``source``, else its ``root`` directory, else all its files."""
        if self._is_packed(spark, source):
            return read_table(spark, source, self.table)
        input_dir = self._folder(spark, source)
        skipped_df = _with_content(list_skipped_files(spark, input_dir))
        return self._as_rows(
            _load_binary_files(spark.read, input_dir).union(skipped_df), input_dir
        )

    def stream(
        self,
        spark: SparkSession,
        source: str,
        staging_dir: str,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream the same rows as ``read`` for the files that have arrived so far.

        Files that Spark would skip are appended once to a table in ``staging_dir`` and streamed
        from there. That directory must be retained as long as the stream's checkpoint.
        """
        if self._is_packed(spark, source):
            return stream_table(spark, source, self.table, files_per_batch)
        input_dir = self._folder(spark, source)
        staging_glob = filesystem.escape_glob(staging_dir)
        filesystem.make_directory(spark, staging_dir)
        staged_df = spark.read.schema(_BINARY_FILE_SCHEMA).parquet(staging_glob)
        if not (
            unstaged_df := list_skipped_files(spark, input_dir).join(
                staged_df, "path", "anti"
            )
        ).isEmpty():
            _with_content(unstaged_df).write.parquet(staging_dir, mode="append")
        files_df = _load_binary_files(
            create_stream_reader(spark, files_per_batch), input_dir
        )
        skipped_df = (
            create_stream_reader(spark)
            .schema(_BINARY_FILE_SCHEMA)
            .parquet(staging_glob)
        )
        return self._as_rows(files_df.union(skipped_df), input_dir)

    def _is_packed(self, spark: SparkSession, source: str) -> bool:
        return filesystem.exists(spark, table_path(source, self.table))

    def _folder(self, spark: SparkSession, source: str) -> str:
        source_dir = filesystem.qualify_path(spark, source)
        root_dir = f"{source_dir}/{self.root}"
        return root_dir if filesystem.exists(spark, root_dir) else source_dir

    def _as_rows(self, files_df: DataFrame, input_dir: str) -> DataFrame:
        content = col("content")
        return files_df.select(
            concat(lit(self.root), substr("path", lit(len(input_dir) + 1))).alias(
                "path"
            ),
            col("modificationTime").alias("modified_at"),
            (content.cast("string") if self.is_text else content).alias("content"),
        )


EXPORTS = FileKind("roster_exports", "exports", is_text=True)
PLAN_FILES = FileKind("breeding_files", "Breedings", is_text=True)
WORKBOOKS = FileKind("plate_workbooks", "plates", is_text=False)


def list_skipped_files(spark: SparkSession, source: str) -> DataFrame:
    """List the path, modificationTime and length of the files in ``source`` that Spark skips."""
    files = [
        dict(zip(_LISTING_SCHEMA.names, file))
        for file in filesystem.list_hidden_or_empty_files(spark, source)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(files, _LISTING_SCHEMA))


def spread(files_df: DataFrame) -> DataFrame:
    """Repartition the files across all cores if there are fewer partitions than cores.

    Packed files compress so well that size-based input splits can leave most cores idle, and
    decoding a file costs far more than shuffling it.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(parallelism, "path")
        if files_df.rdd.getNumPartitions() < parallelism
        else files_df
    )


def _load_binary_files(reader, input_dir: str) -> DataFrame:
    return reader.load(
        filesystem.escape_glob(input_dir),
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
    )


def _with_content(listing_df: DataFrame) -> DataFrame:
    return listing_df.withColumn(
        "content", arrow_udf(_read_file_contents, "binary")("path", "length")
    )


def _read_file_contents(paths: pa.Array, lengths: pa.Array) -> pa.Array:
    files = zip(paths.to_pylist(), lengths.to_pylist())
    return pa.array(
        [read_file(path) if length else b"" for path, length in files], pa.binary()
    )
