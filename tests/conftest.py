import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from cagebook.catalog import JOBS
from cagebook.schemas import TABLE_SCHEMAS
from cagebook.session import local_session
from cagebook.sinks.output import Output
from tests.awkward import generate_edge_case_rows
from tests.helpers import (
    REPORT_DATE,
    create_arrow_table,
    executed_plans,
    read_report,
    write_table,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "100000",
        # The inputs are tiny, so JIT-optimizing the generated code would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    with local_session("cagebook tests", 4, conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def smallest_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.001")
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def tables(smallest_tables) -> dict[str, list[dict]]:
    """Return the rows of the sf0.001 tables with edge-case rows appended."""
    return {
        name: pq.read_table(smallest_tables / f"{name}.parquet").to_pylist()
        + create_arrow_table(TABLE_SCHEMAS[name], edge_case_rows).to_pylist()
        for name, edge_case_rows in generate_edge_case_rows().items()
    }


@pytest.fixture(scope="session")
def colony(tables, tmp_path_factory) -> str:
    """Write ``tables`` as Parquet to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("colony")
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def duck(colony):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{colony}/{name}.parquet'"
            )
        yield connection


@pytest.fixture
def out(tmp_path) -> Output:
    return Output(str(tmp_path / "out"), REPORT_DATE)


class Run(NamedTuple):
    """A job's result, its output location and the physical plans of every query it executed."""

    frame: DataFrame
    result: pa.Table
    out: Output
    plans: list[str]

    @property
    def rows(self) -> list[dict]:
        return self.result.to_pylist()

    def report(self, name: str, sep: str = "\t") -> list[dict]:
        return read_report(self.out.path(f"211215-{name}"), sep)

    def table(self, name: str) -> list[dict]:
        return pq.read_table(self.out.path(name)).to_pylist()


@pytest.fixture(scope="session")
def run(spark, colony, tmp_path_factory, request):
    """Return a session-cached job runner over ``colony`` that passes ``out`` where accepted."""

    @cache
    def run_job(name: str) -> Run:
        job = JOBS[name]
        output = Output(str(tmp_path_factory.mktemp(name)), REPORT_DATE)
        args = [output] if "out" in inspect.signature(job).parameters else []
        with executed_plans(spark) as plans:
            df = job(spark, colony, *args)
            return Run(df, df.toArrow(), output, plans)

    # Small jobs leave most cores idle, so warm the cache in parallel for the jobs that tests are
    # parametrized with. Failures are not cached, so they are raised again in the relevant test.
    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    requested_names = {
        callspec.params.get("name") for callspec in callspecs if callspec
    }
    with ThreadPoolExecutor(4) as pool:
        for name in sorted(requested_names & JOBS.keys()):
            pool.submit(run_job, name)
    return run_job
