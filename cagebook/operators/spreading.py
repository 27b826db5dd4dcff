"""Repartitioning with a partition count that scales with the input size."""

from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame

from cagebook import filesystem
from cagebook.operators.ranking import parse_sort_keys, sort_by_keys

# A roster row takes about 25 bytes on disk, and over twenty times that in a task's hash table.
STORED_BYTES_PER_TASK = 4 << 20
_MOST_TASKS = 1 << 14
_FILES_MEASURED = 32


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys``, scaling the partition count with the size of the input files.

    Adaptive query execution sizes tasks by their compressed input, which is too coarse for a stage
    that explodes its rows or keeps nearly all of them in a hash table. The estimated count is
    capped at ``_MOST_TASKS`` or the session's number of shuffle partitions, whichever is larger.
    """
    num_partitions = _estimate_partition_count(rows)
    if not num_partitions:
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def repartition_and_sort(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort like ``sort_by_keys``, scaling the partition count with the size of the input files."""
    num_partitions = _estimate_partition_count(rows)
    order = parse_sort_keys(keys)
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return sort_by_keys(rows, *keys)
    return rows.repartitionByRange(num_partitions, *order).sortWithinPartitions(order)


def _estimate_partition_count(rows: DataFrame) -> int:
    """Estimate the partition count from sampled input file sizes, or return 0 if there are none."""
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())
    sampled_files = files[:: len(files) // _FILES_MEASURED + 1]
    mean_size = sum(
        filesystem.size(spark, unquote(file)) / len(sampled_files)
        for file in sampled_files
    )
    max_partitions = max(
        _MOST_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(ceil(mean_size * len(files) / STORED_BYTES_PER_TASK), max_partitions)
