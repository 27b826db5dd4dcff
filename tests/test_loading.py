"""Tests for loading raw colony files into the input tables used by the jobs."""

import csv
import random

import pytest

from cagebook.plans.loading import load_roster
from cagebook.schemas import ROLES, TABLE_SCHEMAS
from cagebook.sources.delimited import read_roster_text
from cagebook.sources.tables import read_table
from tests.helpers import create_arrow_table, bag, executed_stages, rows_shuffled


@pytest.mark.parametrize("title_lines", [0, 2])
def test_loads_delimited_file_into_roster_table(spark, tmp_path, out, title_lines):
    file = tmp_path / "colony #1.txt"
    file.write_text(
        "title\n" * title_lines + 'Cage;Wt. g;Tag\nNRB1;20;" t1;"\n1;2;3;4\nHAT2\n'
    )
    load_roster(spark, str(file), out, sep=";", skip_lines=title_lines)
    roster = read_table(spark, out.folder, "roster").sort("row_id")
    assert roster.select("tag", "cage", "sex").collect() == [
        (" t1;", "NRB1", None),
        (None, "HAT2", None),
    ]
    rejects = spark.read.parquet(out.path("rejected_roster"))
    assert bag(rejects.select("record")) == bag([("1;2;3;4",)])


def test_reads_file_with_title_lines_and_multiline_fields_in_parallel(
    spark, tmp_path, configured
):
    # The field values are synthetic random text, and one spans several input splits.
    rng = random.Random(6)
    tokens = ["a", "b", ",", '"', "\n", "\r\n", "Δ"]
    notes = ["".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(2000)]
    records = [
        (str(n), "A", note) for n, note in enumerate([*notes, 'x,"\n' * 4000, *notes])
    ]
    with (tmp_path / "roster.csv").open("w", newline="", encoding="utf-8-sig") as file:
        file.write(f'a,"title {"." * 5000}\n' * 2)
        csv.writer(file).writerows([("Tag", "Cage", "Notes"), *records, ("", "", "")])
        file.write('\n1,5" cage\n2,"never closed\n3,B')
    with configured({"spark.sql.files.maxPartitionBytes": "4k"}):
        roster = read_roster_text(spark, str(tmp_path), ",", skip_lines=2).rows.sort(
            "row_id"
        )
    edge_cases = zip(
        [None, "1", "2", "3"], [None, '5" cage', '"never closed', "B"], [None] * 4
    )
    assert roster.select("tag", "cage", "notes").collect() == [*records, *edge_cases]
    assert roster.selectExpr("shiftright(row_id, 33)").distinct().count() > 10


def test_single_line_records_are_not_shuffled(spark, tmp_path):
    single_line_csv = '1,A\n2,"B"\n' * 1000
    (tmp_path / "roster.csv").write_text(
        f'Tag,Cage\n{single_line_csv}3,"C\n\nD"\n{single_line_csv}'
    )
    with executed_stages(spark) as stages:
        actual = bag(
            read_roster_text(spark, str(tmp_path), ",").rows.select("tag", "cage")
        )
    assert actual == {("1", "A"): 2000, ("2", "B"): 2000, ("3", "C\n\nD"): 1}
    # For each line containing a quote, two flags (but not the text) go through two shuffles.
    assert 0 < rows_shuffled(stages) - 2 * 2000 < 400


def test_each_file_is_parsed_with_its_own_header_or_rejected(spark, tmp_path):
    files = {
        "a": "Tag,Cage\n1,A",
        "b #": "cage,tag\nB,2",
        "c +": "Tag\n3",
        "d": "",
        "_e": "Tag",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    roster, rejects = read_roster_text(spark, str(tmp_path), ",")
    assert roster.sort("row_id").select("tag", "cage").collect() == [
        ("1", "A"),
        ("2", "B"),
    ]
    reasons = {row.path.rpartition("/")[2]: row.reason for row in rejects.collect()}
    assert reasons == {"c +": "no header Cage", "d": "empty file", "_e": "hidden name"}


def test_archive_keeps_well_columns_and_is_not_overwritten_on_wrong_separator(
    spark, tmp_path, out
):
    file = tmp_path / "archive.csv"
    file.write_text("Tag,Cage,WellRow,well_col\n1,A,B,07\n")
    load_roster(spark, str(file), out, sep=",", table="roster_archive")
    with pytest.raises(ValueError, match="no header Tag, Cage"):
        load_roster(spark, str(file), out, table="roster_archive")
    archive = read_table(spark, out.folder, "roster_archive")
    assert archive.select("tag", "well_row", "well_col").collect() == [("1", "B", "07")]


def test_loaded_plans_match_breeder_list_in_order(run):
    job = run("load_breeding_plans")
    plans = sorted(job.table("breeding_plans.parquet"), key=lambda plan: plan["row_id"])
    breeders = sorted(
        run("breeder_list").rows, key=lambda row: (row["path"], row["mating_no"])
    )
    assert [plan["row_id"] for plan in plans] == list(range(1, len(plans) + 1))
    for role in ROLES:
        loaded = [
            (plan["source_file"], (plan[role] or "").strip("t") or None)
            for plan in plans
        ]
        assert loaded == [
            (row["path"], row["tag"]) for row in breeders if row["role"] == role
        ]
    rejects = run("breeder_list").table("rejected_plans")
    assert bag(job.table("rejected_breeding_plans")) == bag(rejects)


def test_loaded_samples_match_workbook_rows_in_order(run):
    samples = run("load_plate_samples").result.sort_by("row_id")
    workbook_rows = (
        run("read_plate_workbooks").result.sort_by("sheet_row").sort_by("path")
    )
    assert (
        samples.column_names
        == create_arrow_table(TABLE_SCHEMAS["plate_samples"], []).column_names
    )
    loaded = samples.drop_columns(["row_id", "strain"]).rename_columns(
        {"source_file": "path"}
    )
    assert loaded.to_pylist() == workbook_rows.drop_columns("sheet_row").to_pylist()
