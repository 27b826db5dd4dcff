"""Test parsing and importing spreadsheet exports against Python's csv module."""

import csv
import io
import random
from itertools import pairwise

import pytest

from cagebook.plans import exports
from cagebook.schemas import ROSTER_COLUMNS, TABLE_SCHEMAS
from cagebook.sinks.output import Output
from cagebook.sources.delimited import read_roster_text
from cagebook.sources.exports import parse_exports
from tests import by_hand
from tests.by_hand import export_records, group_by, live_files_by_sheet, status
from tests.helpers import bag, collect_dicts, create_df, read_report


def test_parsed_records_match_csv_module(run, tables):
    job = run("read_roster_exports")
    expected = [
        record for file in tables["roster_exports"] for record in export_records(file)
    ]
    assert bag(job.rows) == bag(expected)
    assert ("x - y", "Live") in {
        (row["sheet"], row["tab"]) for row in job.table("export_records")
    }
    assert bag(job.table("rejected_exports")) >= bag(
        [
            (
                "exports/a/x - y - Live.csv",
                "more cells than the header",
                "HAT2,3,4,5,6",
            ),
            ("exports/b/gone - Live.tsv", "no header Tag", None),
            ("exports/a/empty - Live.csv", "empty file", None),
        ]
    )


def test_parses_random_files_written_by_csv_module(spark):
    # Field values are synthetic fuzz data.
    rng, files = random.Random(5), []
    for file_index in range(300):
        path = f"{file_index}.{rng.choice(['csv', 'tsv'])}"
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            delimiter="," if path.endswith("csv") else "\t",
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(
            rng.sample(["Tag", "Cage", "Cage", "Notes", "Other\n", "tag"], 5)
        )
        fragments = ["a", " ", ",", "\t", '"', "\n", "\r\n", "Δ"]
        for num_fields in rng.choices(range(7), k=8):
            lengths = rng.choices(range(4), k=num_fields)
            writer.writerow(
                "".join(rng.choices(fragments, k=length)) for length in lengths
            )
        files.append({"path": path, "skip_lines": 0, "content": buffer.getvalue()})
    records_df = parse_exports(
        create_df(spark, TABLE_SCHEMAS["roster_exports"], files)
    ).rows
    assert bag(records_df) == bag(
        record for file in files for record in export_records(file)
    )


def test_preserves_long_fields_bare_carriage_returns_and_unclosed_quotes(spark):
    note = 'a "long" note,\n' * 20_000
    escaped_note = note.replace('"', '""')
    # The title line and the last record are intentionally malformed.
    text = f'a "title\nTag,Cage,Notes\n1,a\rb,"{escaped_note}"\n2,"open'
    files = [("x.csv", None, 1, text), ("y.csv", None, 9, "a")]
    files_df = create_df(spark, TABLE_SCHEMAS["roster_exports"], files)
    records_df = parse_exports(files_df).rows.select("tag", "cage", "notes")
    assert bag(records_df) == bag([("1", "a\rb", note), ("2", '"open', None)])


def test_import_cleans_each_file_independently(run, tables):
    expected = []
    for file in tables["roster_exports"]:
        for cage, rows in group_by(
            by_hand.filter_living(export_records(file)), "cage"
        ).items():
            surplus_count = sum(map(by_hand.is_surplus, rows))
            in_facility = any(room in cage.upper() for room in ("NRB", "HAT", "HOP"))
            expected += [
                (
                    row["path"],
                    row["record_no"],
                    row["tag"],
                    by_hand.clean_tag(row["tag"]),
                    cage,
                )
                + (
                    row["ear"] and f"'{row['ear']}",
                    row["sex"] or "temp",
                    row["lineage"] or "NA",
                )
                + (status(row["dod"]), by_hand.parse_date(row["dob"]))
                + by_hand.parse_plate_position(row["plate"])[::3]
                + (surplus_count, len(rows), surplus_count / len(rows))
                for row in rows
                if in_facility and "transfer" not in status(row["dod"])
            ]
    assert bag(run("import_roster_exports").rows) == bag(expected)


def test_reimporting_raw_files_replaces_only_their_rows(spark, tmp_path, out):
    def import_files(day: str, files: dict[str, str]):
        input_dir = tmp_path / f"{day} #1+2%20"
        input_dir.mkdir()
        for name, text in files.items():
            (input_dir / name).write_text(f"title\n{text}", encoding="utf-8")
        options = {"sep": "|", "skip_lines": 1, "drop_headers": False}
        return exports.import_roster_exports(spark, str(input_dir), out, **options)

    roster_text = "Tag|Cage|DOD\n1|AA1\n2|AA2|f.d.\n"
    import_files(
        "monday",
        {"Süd #1+%41.txt": roster_text, "b.txt": roster_text, "c.txt": roster_text},
    )
    animals_df = import_files(
        "tuesday", {"b.txt": "Cage|Tag\nAA1|3\n", "c.txt": "no roster"}
    )
    assert bag(animals_df.select("path", "tag")) == bag(
        [("exports/Süd #1+%41.txt", "1"), ("exports/b.txt", "3")]
    )

    def read_table(name: str):
        return out.stored(spark, name, "path").read()

    assert bag(read_table("import_rejects").select("path")) == bag([("exports/c.txt",)])
    assert read_table("imported_files").dropna().count() == 3
    counts_df = (
        read_table("import_counts")
        .filter("path LIKE '%#%'")
        .select("stage", "animals", "cages")
    )
    assert bag(counts_df) == bag([("loaded", 2, 2), ("alive", 1, 1), ("on_site", 1, 1)])


def test_daily_run_reports_on_latest_file_per_sheet(run, tables):
    expected = []
    for sheet, files in live_files_by_sheet(tables["roster_exports"]).items():
        living_rows = by_hand.filter_living(export_records(files[-1]))
        rows_by_cage = group_by(living_rows, "cage")
        mixed_cages = {
            cage
            for cage in rows_by_cage
            if len(set(map(by_hand.is_surplus, rows_by_cage[cage]))) == 2
        }
        females = [
            row
            for row in living_rows
            if row["sex"] == "F" and row["cage"] in mixed_cages
        ]
        groups = [
            {(row["cage"], status(row["dod"])) for row in rows}
            for rows in (females, living_rows)
        ]
        counts = map(len, [living_rows, rows_by_cage, *groups])
        expected.append((sheet, files[-1]["path"], *counts, len(rows_by_cage) >= 200))

    job = run("consolidate_exports")
    assert bag(job.rows) == bag(expected)
    assert len(job.report("AllCages")) == sum(row["cages"] for row in job.rows)
    assert len(job.report("FemaleCons")) == sum(
        row["female_groups"] for row in job.rows
    )
    euthanasia_group_count = sum(row["euthanasia_groups"] for row in job.rows)
    assert len(job.report("euthanize_sheet", ",")) == euthanasia_group_count
    assert "exports/b/gone - Live.tsv" in {
        row["path"] for row in job.report("rejected_exports")
    }


def test_failed_daily_run_completes_on_retry(spark, run, colony, out, monkeypatch):
    original_report = Output.report

    def fail_on_female_report(output, name, *args, **kwargs):
        if name == "FemaleCons":
            raise OSError("made-up full disk")
        return original_report(output, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Output, "report", fail_on_female_report)
        exports.consolidate_exports(spark, colony, out)
    exports.consolidate_exports(spark, colony, out)

    for name in ("AllCages", "FemaleCons"):
        assert read_report(out.path(f"211215-{name}")) == run(
            "consolidate_exports"
        ).report(name)


def test_detects_changes_between_consecutive_exports(run, tables):
    def build_snapshot(file):
        records = reversed(export_records(file))
        return {
            by_hand.clean_tag(row["tag"]): (row["cage"], status(row["dod"]))
            for row in records
        }

    expected = []
    for sheet, files in live_files_by_sheet(tables["roster_exports"]).items():
        for previous_file, current_file in pairwise(filter(export_records, files)):
            old = build_snapshot(previous_file)
            new = build_snapshot(current_file)
            for tag in (old.keys() | new.keys()) - {None}:
                change_type = (
                    "added"
                    if tag not in old
                    else "changed" if tag in new else "removed"
                )
                cages, statuses = zip(
                    old.get(tag, (None, None)), new.get(tag, (None, None))
                )
                if old.get(tag) != new.get(tag):
                    expected.append(
                        (
                            current_file["path"],
                            tag,
                            sheet,
                            change_type,
                            *cages,
                            *statuses,
                        )
                    )
    assert bag(run("export_changes").rows) == bag(expected)


def test_roster_report_round_trips(spark, tables, out):
    rows = [row for row in tables["roster"] if row["row_id"] > 0 and row["cage"]]
    roster_df = create_df(spark, TABLE_SCHEMAS["roster"], rows).repartitionByRange(
        3, "row_id"
    )
    path = out.report("roster", roster_df.sortWithinPartitions("row_id").drop("row_id"))
    actual = collect_dicts(
        read_roster_text(spark, path).rows.sort("row_id").select(*ROSTER_COLUMNS)
    )
    assert actual == collect_dicts(roster_df.sort("row_id").select(*ROSTER_COLUMNS))


def test_rejects_quote_as_delimiter(spark):
    with pytest.raises(ValueError, match="cannot separate"):
        parse_exports(create_df(spark, TABLE_SCHEMAS["roster_exports"], []), sep='"')
