"""Tests that streaming results are independent of arrival order, batching and restarts."""

import os
import random
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cagebook.catalog import JOBS
from cagebook.sinks.stored import VersionedTable
from cagebook.streaming.arrivals import stream_export_ingest
from tests.by_hand import export_records, live_files_by_sheet
from tests.helpers import bag, unpack_files, write_table

STREAMED_TABLES = {
    "stream_roster_upsert": "roster_edits",
    "stream_daily_marks": "roster_edits",
    "stream_cage_surplus": "roster_edits",
    "stream_export_ingest": "roster_exports",
    "stream_breeder_alerts": "breeding_files",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_unaffected_by_mid_batch_crash_and_backdated_file(
    spark, run, tables, tmp_path, out, monkeypatch, name
):
    job = JOBS[name]
    source_table = STREAMED_TABLES[name]
    shuffled_rows = random.Random(4).sample(
        tables[source_table], len(tables[source_table])
    )
    write_table(tmp_path, "roster", tables["roster"])
    for part in (0, 1):
        write_table(tmp_path, source_table, shuffled_rows[part::3], part)

    original_replace = VersionedTable.replace

    def crash_after_writing(table, rows, cleared=None, version=None):
        original_replace(table, rows, cleared, version)
        if version == 2:
            raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(VersionedTable, "replace", crash_after_writing)
        job(spark, str(tmp_path), out, files_per_batch=1)
    write_table(tmp_path, source_table, shuffled_rows[2::3], 2)
    os.utime(
        tmp_path / f"{source_table}.parquet" / "2.parquet",
        (time.time() - 30 * 86_400,) * 2,
    )

    assert bag(job(spark, str(tmp_path), out, files_per_batch=1)) == bag(run(name).rows)


def test_ingest_keeps_records_from_latest_file_per_sheet(spark, run, tables):
    expected_sheets, expected_records = [], []
    for sheet, files in live_files_by_sheet(tables["roster_exports"]).items():
        latest_records = export_records(files[-1])
        num_cages = len({record["cage"] for record in latest_records})
        expected_sheets.append(
            (
                sheet,
                len(files),
                files[-1]["path"],
                len(latest_records),
                num_cages,
                num_cages >= 200,
            )
        )
        expected_records += [{"sheet": sheet} | record for record in latest_records]
    result = run("stream_export_ingest")
    assert bag(result.rows) == bag(expected_sheets)
    assert bag(result.out.stored(spark, "live_records", "sheet").read()) == bag(
        expected_records
    )


def test_newer_raw_file_replaces_sheet_even_if_rejected(spark, tmp_path, out):
    def write_and_ingest(day: str, csv_text: str):
        (tmp_path / "exports" / day).mkdir(parents=True)
        (tmp_path / "exports" / day / "room #1 - Live.csv").write_text(csv_text)
        return bag(stream_export_ingest(spark, str(tmp_path), out).drop("path"))

    many_cages_csv = "Tag,Cage\n" + "".join(f"1,NRB{n}\n" for n in range(200))
    assert write_and_ingest("2022-01-01", many_cages_csv) == bag(
        [("room #1", 1, 200, 200, True)]
    )
    assert write_and_ingest("2022-01-02", "Item,Boxes\n") == bag(
        [("room #1", 2, 0, 0, False)]
    )
    assert out.stored(spark, "live_records", "sheet").read().isEmpty()
    assert out.stored(spark, "live_rejects", "path").read().count() == 1


def test_old_empty_and_hidden_raw_files_are_ingested_exactly_once(spark, tmp_path, out):
    def write_and_ingest(days_ago: int, files: dict[str, str]):
        metadata = {"modified_at": datetime.now(UTC) - timedelta(days_ago)}
        file_rows = (
            {"path": f"exports/{name} - Live.csv", "content": files[name]}
            for name in files
        )
        unpack_files(tmp_path, (file | metadata for file in file_rows))
        sheets_df = stream_export_ingest(spark, str(tmp_path), out)
        return bag(sheets_df.select("sheet", "versions", "records"))

    csv_text = "Tag,Cage\n1,NRB1\n"
    write_and_ingest(1, {"b/x": csv_text, "b/_z": csv_text})
    assert write_and_ingest(30, {"a/x": "", "a/y": csv_text}) == bag(
        [("x", 2, 1), ("y", 1, 1), ("_z", 1, 1)]
    )
    assert write_and_ingest(0, {"c/y": ""}) == bag(
        [("x", 2, 1), ("y", 2, 0), ("_z", 1, 1)]
    )
    assert out.stored(spark, "live_rejects", "path").read().count() == 2
