"""A versioned Parquet table that supports upserts and deletes by key without a full rewrite."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cagebook import filesystem
from cagebook.operators.joins import semi_join, skew_join, union_by_name

_COMMITTED_VERSION_PATTERN = re.compile(
    r"(.*/v(\d+)-(full|changes|since(\d+))-[0-9a-f]+)/_SUCCESS"
)
# Lookups push at most this many keys down to Parquet, which evaluates IN lists of ten exactly.
_NAMED_KEYS, _KEYS_PER_LIST = 300, 10


class _Version(NamedTuple):
    """A directory with all changes from version ``since`` onward (0 for a full snapshot)."""

    number: int
    path: str
    since: int


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table of numbered versions, each holding the rows of the keys it replaces.

    A version becomes visible once Spark commits it and is immutable afterwards, so a failed write
    leaves the table unchanged. Reads resolve each key to the latest version that contains it.

    Small updates stay cheap on a large table. Files are sorted by key, so ``lookup`` reads only
    the pages that may contain its keys. Once a read needs more than ``max_changes`` versions, the
    next write compacts the latest ones, stopping at any version more than twice the combined size
    of those after it. The base snapshot is thus rewritten only when changes reach half its size.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_changes: int = 16

    def exists(self) -> bool:
        return bool(self._layers())

    def newest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((layer.number for layer in self._layers()), default=-1)

    def create(self, rows: DataFrame) -> None:
        """Create the table with ``rows`` as version 0, unless it already exists."""
        if not self.exists():
            self.replace(rows, version=0)

    def replace(
        self,
        rows: DataFrame,
        cleared: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Replace all existing rows for the keys in ``rows`` or ``cleared`` with ``rows``.

        Rewriting the latest ``version`` is a no-op, so a stream can safely replay its last batch.
        """
        layers = self._layers()
        latest_version = layers[-1].number if layers else -1
        new_version = latest_version + 1 if version is None else version
        if new_version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot go back to {new_version}"
            )
        if new_version == latest_version:
            return

        output_df = rows.withColumn("_cleared", lit(False))
        if layers and cleared is not None:
            output_df = union_by_name(
                output_df, cleared.select(*self.keys, lit(True).alias("_cleared"))
            )
        layers_to_compact = self._due_for_merging(layers)
        if layers_to_compact:
            output_df = self._newest_rows([*self._load(layers_to_compact), output_df])
        if layers_to_compact == layers:
            version_type = "full"
            output_df = output_df.filter(~col("_cleared"))
        else:
            version_type = (
                f"since{layers_to_compact[0].since}" if layers_to_compact else "changes"
            )
        output_path = (
            f"{self.path}/v{new_version:08}-{version_type}-{filesystem.unique_suffix()}"
        )
        writer = output_df.sortWithinPartitions(self.keys[0]).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(output_path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before version ``before``."""
        return self._read(lit(True), before)

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but return only the rows matching ``keys``."""
        sort_key = col(self.keys[0])
        key_values = [
            value for (value,) in keys.select(sort_key).distinct().take(_NAMED_KEYS + 1)
        ]
        key_filter = lit(True)
        if len(key_values) <= _NAMED_KEYS:
            in_predicates = (
                sort_key.isin(*chunk) for chunk in batched(key_values, _KEYS_PER_LIST)
            )
            key_filter = reduce(or_, in_predicates, lit(False))
        return semi_join(self._read(key_filter, before), keys.select(*self.keys))

    def _read(self, key_filter: Column, before: int | None) -> DataFrame:
        if not (layers := self._layers(before)):
            raise FileNotFoundError(f"no table is stored at {self.path}")
        merged_df = self._newest_rows(
            [df.filter(key_filter) for df in self._load(layers)]
        )
        return merged_df.filter(~col("_cleared")).drop("_cleared")

    def _layers(self, before: int | None = None) -> list[_Version]:
        """Return the versions needed to reconstruct the table, oldest first."""
        success_markers = filesystem.glob(
            self.spark, f"{filesystem.escape_glob(self.path)}/v*/_SUCCESS"
        )
        versions = [
            _Version(
                int(match[2]),
                match[1],
                0 if match[3] == "full" else int(match[4] or match[2]),
            )
            for match in filter(
                None, map(_COMMITTED_VERSION_PATTERN.fullmatch, success_markers)
            )
        ]
        layers = []
        for version in sorted(versions, reverse=True):
            if before is None or version.number < before:
                layers.insert(0, version)
                before = version.since
        return layers

    def _due_for_merging(self, layers: list[_Version]) -> list[_Version]:
        if len(layers) <= self.max_changes:
            return []
        sizes = [filesystem.size(self.spark, layer.path) for layer in layers]
        start = len(layers) - 1
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return layers[start:]

    def _load(self, versions: list[_Version]) -> list[DataFrame]:
        base_path, *delta_paths = (
            filesystem.escape_glob(version.path) for version in versions
        )
        base_df = self.spark.read.parquet(base_path)
        return [
            base_df,
            *(
                self.spark.read.schema(base_df.schema).parquet(path)
                for path in delta_paths
            ),
        ]

    def _newest_rows(self, layer_dfs: list[DataFrame]) -> DataFrame:
        """Return each key's rows from its latest layer, keeping tombstones for deleted keys."""
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        indexed_dfs = [
            df.withColumn("_layer", lit(i)) for i, df in enumerate(layer_dfs)
        ]
        latest_layer_df = (
            union_by_name(*indexed_dfs[1:])
            .groupBy(*self.keys)
            .agg(F.max("_layer").alias("_newest"))
        )
        return (
            skew_join(union_by_name(*indexed_dfs), latest_layer_df, self.keys, "left")
            .filter(col("_layer") == coalesce("_newest", lit(0)))
            .select(layer_dfs[0].columns)
        )
