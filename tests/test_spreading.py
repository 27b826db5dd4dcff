"""Tests that task count scales with input size while rows per task stay bounded."""

import pytest

from cagebook.catalog import JOBS
from cagebook.operators import spreading
from tests.helpers import (
    collect_dicts,
    executed_stages,
    make_numbered_rows,
    read_report,
    write_table,
)

DISTRIBUTED_JOBS = [
    "cage_summary",
    "pedigree_generations",
    "cage_contents_by_sex",
    "euthanasia_sheet",
]


@pytest.mark.parametrize("job", DISTRIBUTED_JOBS)
def test_task_count_scales_with_roster_size(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(spreading, "STORED_BYTES_PER_TASK", 2000)
    task_counts = []
    for num_rows in (500, 3000):
        input_dir = tmp_path / f"{num_rows} lines, 100% #1"
        rows = [(str(n), f"NRB{n}", "F", str(n % 100)) for n in range(num_rows)]
        write_table(
            input_dir, "roster", make_numbered_rows("tag cage sex father", *rows)
        )
        write_table(input_dir, "roster_archive", [])
        with executed_stages(spark) as stages:
            assert len(collect_dicts(JOBS[job](spark, str(input_dir)))) == num_rows
        task_counts.append(
            max(stage.tasks for stage in stages if stage.rows_received >= num_rows)
        )
    assert task_counts[1] > 2 * task_counts[0]


@pytest.mark.parametrize(
    "job", ["cage_contents_by_sex", "cage_summary", "euthanasia_sheet"]
)
def test_rows_per_task_stay_bounded_in_every_listing_stage(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(spreading, "STORED_BYTES_PER_TASK", 2000)
    rows_per_task = []
    for num_rows in (600, 3000):
        input_dir = tmp_path / str(num_rows)
        rows = [(str(n), f"NRB{n}", "F") for n in range(num_rows)]
        write_table(input_dir, "roster", make_numbered_rows("tag cage sex", *rows))
        with executed_stages(spark) as stages:
            assert len(collect_dicts(JOBS[job](spark, str(input_dir)))) == num_rows
        rows_per_task.append(max(stage.rows_received / stage.tasks for stage in stages))
    assert rows_per_task[1] < 1.5 * rows_per_task[0]


def test_report_sort_parallelism_scales_with_row_count(
    spark, tmp_path, monkeypatch, out
):
    monkeypatch.setattr(spreading, "STORED_BYTES_PER_TASK", 2000)
    rows_per_task = []
    for num_rows in (600, 3000):
        input_dir = tmp_path / str(num_rows)
        rows = [
            (f"NRB{n // 2}", ["hold", "disp"][n % 2], str(n), "PB7")
            for n in range(num_rows)
        ]
        write_table(
            input_dir, "roster", make_numbered_rows("cage dod tag lineage", *rows)
        )
        with executed_stages(spark) as stages:
            JOBS["euthanasia_sheet"](spark, str(input_dir), out)
        report_rows = read_report(out.path(out.dated("euthanize_sheet")), ",")
        assert [tuple(row.values()) for row in report_rows] == sorted(rows)
        rows_per_task.append(max(stage.rows_received / stage.tasks for stage in stages))
    assert rows_per_task[1] < 1.5 * rows_per_task[0]
