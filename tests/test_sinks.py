"""Tests for report output, versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from cagebook.sinks.scratch import materialize, release_materialized, new_scratch_path
from cagebook.sinks.stored import VersionedTable
from tests.helpers import bag, create_df, read_report


def rows(spark, *pairs):
    return create_df(spark, "key string, value string", pairs)


def create_failing_df(spark):
    error_col = raise_error("made-up failure").cast("string")
    return spark.range(2).select(lit("a").alias("key"), error_col.alias("value"))


def test_report_preserves_whitespace_and_quotes(spark, out):
    path = out.report("notes", rows(spark, (' a\t"b"\nc ', None)), blank="-")
    assert Path(path).name == "211215-notes"
    assert read_report(path) == [{"key": ' a\t"b"\nc ', "value": "-"}]


def test_report_can_omit_header(spark, out):
    path = out.report("bare", rows(spark, ("a", "1")), ",", header=False)
    assert "".join(part.read_text() for part in Path(path).glob("part-*")) == "a,1\n"


def test_rerun_overwrites_report_only_on_success(spark, out):
    out.report("list", rows(spark, ("a", "old")))
    path = out.report("list", rows(spark, ("a", "new")))
    with pytest.raises(Exception, match="made-up failure"):
        out.report("list", create_failing_df(spark))
    assert read_report(path) == [{"key": "a", "value": "new"}]
    (superseded_path,) = Path(out.path("_superseded")).iterdir()
    assert read_report(superseded_path) == [{"key": "a", "value": "old"}]


def test_versioned_table_replaces_rows_by_key_and_auto_compacts(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table [1]"), ["key"], max_changes=2)
    table.create(rows(spark, ("a", "1"), ("a", "2"), ("b", "3"), ("c", "4")))
    table.create(rows(spark, ("z", "0")))
    table.replace(rows(spark, ("a", "5")), cleared=rows(spark, ("a",), ("b",)))
    table.replace(rows(spark, ("d", "6"), ("d", "6")))
    table.replace(rows(spark, ("b", "7")), cleared=rows(spark, ("c",)))

    assert bag(table.read(before=2)) == bag([("a", "5"), ("c", "4")])
    assert bag(table.read()) == bag([("a", "5"), ("b", "7"), ("d", "6"), ("d", "6")])
    assert all("v00000003-full" in file for file in table.read().inputFiles())


def test_versioned_table_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(rows(spark, ("a", "1")))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(create_failing_df(spark), version=1)
    assert bag(table.read()) == bag([("a", "1")])

    table.replace(rows(spark, ("a", "2")), version=1)
    table.replace(rows(spark, ("a", "3")), version=1)
    assert bag(table.read()) == bag([("a", "2")])
    with pytest.raises(ValueError, match="cannot go back"):
        table.replace(rows(spark, ("a", "4")), version=0)


def test_small_updates_do_not_rewrite_full_snapshot(spark, tmp_path):
    def create_range_df(start: int, end: int, value: str):
        return spark.range(start, end, numPartitions=1).withColumn("value", lit(value))

    table = VersionedTable(spark, str(tmp_path), ["id"], max_changes=2)
    table.create(create_range_df(0, 400_000, "old"))
    for key in range(1, 6):
        table.replace(
            create_range_df(key, key + 1, "new"),
            cleared=create_range_df(key + 10, key + 11, ""),
        )
    assert len(list(tmp_path.glob("*-full-*"))) == 1
    assert (
        len({Path(file).parent for file in table.read().inputFiles()})
        <= 1 + table.max_changes
    )

    result_df = table.lookup(spark.range(4, 18, 2).union(spark.range(399_999, 400_001)))
    assert dict(result_df.collect()) == {4: "new"} | dict.fromkeys(
        [6, 8, 10, 16, 399_999], "old"
    )
    assert table.read().count() == 400_000 - 5


def test_lookup_avoids_full_table_scan(spark, tmp_path, configured):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.create(
        spark.range(1_000_000).repartition(1).sortWithinPartitions(F.hash("id"))
    )
    with configured({"spark.sql.adaptive.enabled": "false"}):
        result_df = table.lookup(spark.range(0, 1_000_000, 100_000))
        assert len(result_df.collect()) == 10
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 10 <= scan.longMetric("numOutputRows").value() < 250_000


def test_materialized_data_stays_in_checkpoint_dir_until_released(spark, colony):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    files = [
        Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
    ]
    assert materialized_df.count() == 3 and all(
        file.is_relative_to(checkpoint_dir) for file in files
    )
    release_materialized(materialized_df)
    assert files and not any(file.exists() for file in files)
    with pytest.raises(KeyError):
        release_materialized(spark.read.parquet(f"{colony}/roster.parquet"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}))
