"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the query plan and, unlike a checkpointed
RDD, gives the optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cagebook.filesystem import TemporaryDirectory, escape_glob

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# This application's temp directory per checkpoint directory, and each materialized table's path.
_app_temp_folders: dict[str, TemporaryDirectory] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, tuple[TemporaryDirectory, str]] = (
    WeakKeyDictionary()
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _get_app_temp_folder(spark: SparkSession) -> TemporaryDirectory:
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _app_temp_folders:
        _app_temp_folders[checkpoint_dir] = TemporaryDirectory(spark, checkpoint_dir)
    return _app_temp_folders[checkpoint_dir]


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path that all executors can access until the application exits."""
    return _get_app_temp_folder(spark).new_path()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to temporary Parquet files and return a DataFrame that reads them."""
    spark = rows.sparkSession
    temp_dir = _get_app_temp_folder(spark)
    path = temp_dir.new_path()
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(escape_glob(path))
    _materialized_paths[table] = temp_dir, path
    return table


def union_materialized(*tables: DataFrame) -> DataFrame:
    """Union any number of ``materialize`` results with the same schema in a single scan."""
    paths = (escape_glob(_materialized_paths[table][1]) for table in tables)
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*paths)


def release_materialized(*tables: DataFrame) -> None:
    """Free the storage of ``materialize`` results, which must not be read afterwards."""
    for table in tables:
        temp_dir, path = _materialized_paths.pop(table)
        temp_dir.take_back(table.sparkSession, path)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` wrapper whose results are released when the block exits."""
    tables = []

    def materialize_and_track(rows: DataFrame) -> DataFrame:
        tables.append(table := materialize(rows))
        return table

    try:
        yield materialize_and_track
    finally:
        release_materialized(*tables)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in the block completes.

    Otherwise they remain until garbage collection, so disk usage accumulates across a job's steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
