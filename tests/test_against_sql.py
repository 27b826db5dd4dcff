"""Test that every job with a reference SQL query returns exactly the same rows as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from cagebook.catalog import JOBS
from tests.helpers import bag


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(run, duck, name):
    expected = duck.sql(get_reference_sql(name)).to_arrow_table()
    actual = run(name).result
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(expected) > 0
    expected_rows = bag(expected.to_pylist())
    actual_rows = bag(actual.to_pylist())
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])
