"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from cagebook.catalog import JOBS
from cagebook.sinks.scratch import materialize
from tests.helpers import executed_plans

FORBIDDEN_OPERATORS_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


@pytest.mark.parametrize("name", [name for name in JOBS if name != "load_roster"])
def test_jobs_avoid_cross_joins_and_row_at_a_time_python_udfs(run, name):
    assert run(name).plans
    assert not any(
        re.search(FORBIDDEN_OPERATORS_PATTERN, plan) for plan in run(name).plans
    )


def test_executed_plans_include_materialized_queries(spark):
    with executed_plans(spark) as plans:
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()
    assert [bool(re.search(FORBIDDEN_OPERATORS_PATTERN, plan)) for plan in plans] == [
        True,
        False,
    ]


@pytest.mark.parametrize("job", ["validate_roster", "audit_breeding_files"])
def test_roster_is_scanned_once(spark, colony, configured, job):
    with configured({"spark.sql.adaptive.enabled": "false"}), executed_plans(
        spark
    ) as plans:
        JOBS[job](spark, colony).collect()
    assert "".join(plans).count("/roster.parquet") == 1


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("status_crosstab", ["cage dod"]),
        (
            "female_consolidation",
            ["row_id tag cage ear sex color dod lineage", "row_id cage dod"],
        ),
        (
            "live_roster",
            ["row_id tag cage ear sex dob dod lineage plate", "row_id cage dod"],
        ),
    ],
)
def test_scans_prune_unused_columns(spark, colony, capsys, name, scans):
    JOBS[name](spark, colony).explain("formatted")
    schemas = re.findall("ReadSchema: struct<(.*)>", capsys.readouterr().out)
    assert [" ".join(re.findall(r"(\w+):", schema)) for schema in schemas] == scans


def test_lineage_filter_is_pushed_down(spark, colony, capsys):
    JOBS["lineage_sex_counts"](spark, colony).explain("formatted")
    assert re.search(
        r"PushedFilters: .*StringContains\(lineage,PB#7\)", capsys.readouterr().out
    )
