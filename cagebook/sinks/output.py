"""Write a job's reports and tables to its output directory."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cagebook import filesystem
from cagebook.parallel import run_concurrently
from cagebook.sinks.scratch import new_scratch_path
from cagebook.sinks.stored import VersionedTable

log = logging.getLogger(__name__)

TAB = "\t"
COMMA = ","


@dataclass(frozen=True)
class Output:
    """An output directory and the date used to prefix report names.

    Reports and tables are staged and moved to their final paths only once complete. A rerun
    replaces them and archives the previous versions under ``_superseded``.
    """

    folder: str
    report_date: date = field(default_factory=date.today)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Output":
        """Create a temporary output for trial runs that lasts until the application exits."""
        return cls(new_scratch_path(spark))

    def dated(self, name: str) -> str:
        return f"{self.report_date:%y%m%d}-{name}"

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def report(
        self,
        name: str,
        rows: DataFrame,
        sep: str = TAB,
        *,
        header: bool = True,
        blank: str = "",
        split_by: Sequence[str] = (),
    ) -> str:
        """Write delimited text to ``yymmdd-<name>`` and return its path.

        Reading the part files in name order preserves the order of ``rows``. Nulls are written as
        ``blank``. The output is partitioned by the ``split_by`` columns, if any.
        """
        with self.publishing(rows.sparkSession, self.dated(name)) as staging_path:
            rows.write.partitionBy(*split_by).csv(
                staging_path,
                sep=sep,
                header=header,
                nullValue=blank,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )
        return self.path(self.dated(name))

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it."""
        spark = rows.sparkSession
        with self.publishing(spark, name) as staging_path:
            rows.write.parquet(staging_path)
        return spark.read.schema(rows.schema).parquet(
            filesystem.escape_glob(self.path(name))
        )

    def stored(self, spark: SparkSession, name: str, *keys: str) -> VersionedTable:
        """Return the named versioned table, which successive runs update by ``keys``."""
        return VersionedTable(spark, self.path(name), keys)

    def replace_by_key(
        self, keys_df: DataFrame, tables: Mapping[str, DataFrame]
    ) -> None:
        """In each named table, replace all rows for the keys in ``keys_df`` with the given rows."""
        spark = keys_df.sparkSession
        write_tasks = [
            partial(
                self.stored(spark, name, *keys_df.columns).replace,
                rows,
                cleared=keys_df,
            )
            for name, rows in tables.items()
        ]
        run_concurrently(spark, write_tasks)

    @contextmanager
    def publishing(self, spark: SparkSession, name: str) -> Iterator[str]:
        """Yield a staging path and move it to the final path if the block succeeds."""
        attempt_id = (
            f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{filesystem.unique_suffix()}"
        )
        staging_path = self.path(f"_staging/{attempt_id}")
        target_path = self.path(name)
        yield staging_path
        if filesystem.exists(spark, target_path):
            filesystem.move(spark, target_path, self.path(f"_superseded/{attempt_id}"))
        filesystem.move(spark, staging_path, target_path)
        log.info("wrote %s", target_path)
