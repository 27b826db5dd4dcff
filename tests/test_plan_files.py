"""Tests for reading breeding plans from a folder of files."""

from datetime import date

from cagebook.plans import breeding
from tests.helpers import bag, make_numbered_rows, read_report, write_table

PLANS = {
    "PB7-2020-10-09/cage_compositions1.txt": "Female1\tMale\nt9999\tt5005\n",
    "fCas H+-201009_cage_compositions2.txt": "Male\tFemale1\tFemale2\r\nt5005\t\t\r\n",
    "PB7-2020-10-09/notes.txt": "not a plan\n",
    "PB7-2021-01-01/cage_compositions1.txt": "Male\nt1\n",
}


def test_audit_filters_by_plan_date_in_both_path_layouts(spark, tmp_path, out):
    for name, text in PLANS.items():
        path = tmp_path / "plans" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    animals = make_numbered_rows(
        "tag cage dod", ("t5005", "NRB1", "breeder"), (None, "NRB2", None)
    )
    write_table(tmp_path, "roster", animals)

    audit = breeding.audit_breeding_files(
        spark,
        str(tmp_path),
        out,
        plan_folder=str(tmp_path / "plans"),
        plan_date=date(2020, 10, 9),
    )

    assert bag(audit.select("plan_lineage", "role", "tag", "row_id")) == bag(
        [
            ("PB7", "male", "5005", 1),
            ("PB7", "female1", "9999", None),
            ("fCas H+", "male", "5005", 1),
        ]
    )
    assert read_report(out.path("211215-missing_planned_tags")) == [{"tag": "9999"}]
    marking_report = read_report(out.path("211215-marking_by_plan_date"))
    assert [(line["plan_date"], line["all_same"]) for line in marking_report] == [
        ("2020-10-09", "false")
    ]
    assert spark.read.parquet(out.path("breeder_list")).count() == 6
    assert bag(spark.read.parquet(out.path("rejected_plans"))) == bag(
        [("Breedings/PB7-2020-10-09/notes.txt", "no header Male")]
    )
