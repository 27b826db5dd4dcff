"""Helpers for processing Arrow batches in Python in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 1 << 14
_GROUP_BATCH_ROWS = 1 << 17


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Slice strings or lists to at most ``MAX_SLICE_BYTES`` plus one value and ``MAX_SLICE_ROWS`` rows."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (
        np.cumsum(lengths + MAX_SLICE_BYTES // MAX_SLICE_ROWS) // MAX_SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def sliced_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel`` per slice, using ``iter_slices`` on its first argument."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0]):
                yield kernel(*(column[row_slice] for column in columns))

    return arrow_udf(apply, return_type)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Encode the texts as UTF-8, treating nulls as empty strings."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def to_list_array(lengths: Iterable[int], values) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    offsets = np.cumsum(np.fromiter(lengths, np.int64))
    return pa.ListArray.from_arrays(pa.array(np.append(0, offsets), pa.int32()), values)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_groups(
    df: DataFrame,
    group_id: Column,
    kernel: Callable[[pa.Table], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to tables of many complete groups, with the group ID in column ``group``.

    Use this instead of ``applyInArrow`` when groups are so small that per-group call overhead
    would dominate. The caller must ensure that group sizes are bounded.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_groups(batches):
            for result in kernel(table):
                yield from result.to_batches()

    partitioned_df = (
        df.repartition(group_id)
        .sortWithinPartitions(group_id)
        .withColumn("group", group_id)
    )
    return partitioned_df.mapInArrow(apply, schema)


def _iter_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        group_ids = batch["group"].to_numpy()
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if buffered_rows >= _GROUP_BATCH_ROWS and last_group_start:
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = []
            buffered_rows = 0
            batch = batch[last_group_start:]
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
