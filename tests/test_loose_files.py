"""Tests that file jobs give the same results for loose files and a packed table of those files."""

import pytest

from cagebook.catalog import JOBS
from cagebook.sinks.output import Output
from cagebook.sources.files import EXPORTS, PLAN_FILES, WORKBOOKS
from tests.helpers import REPORT_DATE, bag, unpack_files, write_table

FILE_KINDS_BY_TABLE = {kind.table: kind for kind in (EXPORTS, PLAN_FILES, WORKBOOKS)}


@pytest.fixture(scope="module")
def routes(tables, tmp_path_factory) -> tuple[str, str]:
    """Return folders with packed and loose copies of the same files, some empty or hidden."""
    packed_dir, loose_dir = tmp_path_factory.mktemp("packed"), tmp_path_factory.mktemp(
        "loose #1"
    )
    for name, kind in FILE_KINDS_BY_TABLE.items():
        files = [
            file | {"modified_at": file["modified_at"].replace(microsecond=0)}
            for file in tables[name]
            if not file.get("skip_lines")
        ][:6]
        latest = max(
            files, key=lambda file: ("Live" in file["path"], file["modified_at"])
        )
        file_name = latest["path"].rpartition("/")[2]
        files += [
            latest
            | {"path": f"{kind.root}/zz/{file_name}", "content": latest["content"][:0]},
            latest | {"path": f"{kind.root}/zz/_Süd %41#{file_name}"},
            latest | {"path": f"{kind.root}/.old/b/Other {file_name}"},
            latest | {"path": f"{kind.root}/_a=b/Third {file_name}"},
        ]
        write_table(packed_dir, name, files)
        unpack_files(loose_dir, files)
    for folder in (packed_dir, loose_dir):
        write_table(folder, "roster", tables["roster"])
    return str(packed_dir), str(loose_dir)


@pytest.mark.parametrize("table", FILE_KINDS_BY_TABLE)
def test_packed_and_loose_sources_return_same_files(spark, routes, table):
    packed, loose = (
        FILE_KINDS_BY_TABLE[table].read(spark, folder).drop("skip_lines")
        for folder in routes
    )
    assert bag(loose) == bag(packed)


@pytest.mark.parametrize(
    ("job", "rejects"),
    [
        ("read_roster_exports", "rejected_exports"),
        ("import_roster_exports", "import_rejects/v*"),
        ("consolidate_exports", None),
        ("audit_breeding_files", "rejected_plans"),
        ("read_plate_workbooks", "rejected_workbooks"),
        ("process_plate_workbooks", "plate_rejects/v*"),
    ],
)
def test_packed_and_loose_sources_return_same_rows_and_rejects(
    spark, routes, tmp_path, job, rejects
):
    outputs = [
        Output(str(tmp_path / name), REPORT_DATE) for name in ("packed", "loose")
    ]
    packed, loose = (
        bag(JOBS[job](spark, folder, out)) for folder, out in zip(routes, outputs)
    )
    assert loose == packed != bag([])
    if rejects:
        packed, loose = (spark.read.parquet(out.path(rejects)) for out in outputs)
        assert bag(loose) == bag(packed)
        assert any("/zz/" in row[0] for row in bag(loose))


def test_truncated_file_does_not_fall_back_to_stale_contents(spark, tmp_path, out):
    older, newer = (tmp_path / "exports" / day / "a - Live.csv" for day in "12")
    for file in (older, newer):
        file.parent.mkdir(parents=True)
        file.write_text("Tag,Cage\n1,NRB1\n")
    JOBS["import_roster_exports"](spark, str(tmp_path), out)
    newer.write_text("")
    imported = JOBS["import_roster_exports"](spark, str(tmp_path), out)
    assert bag(imported.select("path")) == bag([("exports/1/a - Live.csv",)])
    daily = JOBS["consolidate_exports"](spark, str(tmp_path), out)
    assert bag(daily.select("path", "animals")) == bag([("exports/2/a - Live.csv", 0)])
