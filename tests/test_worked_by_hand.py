"""End-to-end job tests on small inputs with hand-computed expected results."""

from datetime import UTC, date, datetime

import pytest

from cagebook.catalog import JOBS
from cagebook.schemas import TABLE_SCHEMAS
from tests.helpers import (
    bag,
    collect_dicts,
    make_numbered_rows,
    read_report,
    write_table,
)


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes the input tables (empty if omitted) and returns a job runner."""

    def write_inputs(**tables):
        for name in TABLE_SCHEMAS:
            write_table(tmp_path, name, tables.get(name, []))
        return lambda job_name, *out, **options: JOBS[job_name](
            spark, str(tmp_path), *out, **options
        )

    return write_inputs


def report(out, name: str, *columns: str, sep: str = "\t") -> list[tuple]:
    rows = read_report(out.path(out.dated(name)), sep)
    return [tuple(row[column] for column in columns) for row in rows]


def test_breeding_outcomes(given):
    columns = "tag father mother dob"
    run_job = given(
        roster=make_numbered_rows(
            columns,
            ("10", "1", "2", "3/4/21"),
            ("t10", "9/t1", "2/3", "2021-03-04"),
            (None, "1", "3", "2021-05-01"),
            ("11", "1", "4", "2020-01-01"),
        ),
        roster_archive=make_numbered_rows(columns, ("12", "1", "3", "unknown")),
        breeding_plans=make_numbered_rows(
            "source_file male female1 female2",
            ("p", "t1", "t2", "3t"),
            ("p", "t", "t2", None),
        ),
    )
    assert bag(run_job("breeding_outcomes")) == bag(
        [(1, 2, 2, date(2021, 3, 4)), (2, 0, 0, None)]
    )


def test_colony_size_by_month(given):
    columns = "lineage cage dob dod"
    run_job = given(
        roster=make_numbered_rows(
            columns,
            ("a", "X", "2021-09-30", "hold"),
            ("a", None, "2021-11-01", None),
            ("a", "Z", "2021-01-01", "f.d."),
            ("b", "Z", "2021-12-01", None),
        ),
        roster_archive=make_numbered_rows(
            columns,
            ("a", "Y", "2021-08-15", "2021-10-31"),
            ("a", "X", "2021-10-02", "11/1/21"),
        ),
    )
    month_ends = [
        date(2021, 8, 31),
        date(2021, 9, 30),
        date(2021, 10, 31),
        date(2021, 11, 30),
    ]
    expected = zip("aaaa", month_ends, [1, 2, 2, 2], [1, 2, 1, 1])
    assert bag(run_job("colony_size_by_month")) == bag(expected)


def test_age_windows(given, out):
    on_date, births = date(2019, 9, 16), [
        "2019-07-14",
        "2019-07-15",
        "2019-08-01",
        "2019-08-02",
    ]
    rows = [("PB#3", "M", dob) for dob in births]
    rows += [("PB#7", "F", births[1]), (None, "M", births[1])]
    run_job = given(
        roster=make_numbered_rows("lineage sex dob", *rows),
        age_requests=[
            (1, on_date, 6.5, 9.0, "PB#", None),
            (2, on_date, 6.5, 9.0, "#3", "F"),
            (3, on_date, 9.0, 6.5, None, None),
            (4, on_date, None, 9.0, "", "M"),
        ],
    )
    min_dob = date(2019, 7, 15)
    max_dob = date(2019, 8, 1)
    expected = [
        (1, min_dob, max_dob, 3),
        (2, min_dob, max_dob, 0),
        (3, date(2019, 8, 2), min_dob, 0),
    ]
    assert bag(run_job("age_window_counts")) == bag([*expected, (4, min_dob, None, 0)])

    animals_df = run_job(
        "age_window_animals",
        out,
        on_date=on_date,
        weeks=(6.5, 9),
        lineage="#[37]",
        sex="^M",
    )
    assert bag(animals_df.select("row_id", "age_days")) == bag([(2, 63), (3, 46)])
    births = report(out, "age_window_births", "earliest_birth", "latest_birth")
    assert births == [("2019-07-15", "2019-08-01")]
    assert report(out, "age_window_cells", "lineage", "n_sex", "n_tag") == [
        ("PB#3", "2", "0")
    ]


def test_prolapse_descendants(given):
    descendant_chain = [(str(n), str(n - 1), None, None) for n in range(21, 35)]
    run_job = given(
        roster=make_numbered_rows(
            "tag father mother notes",
            ("9", "20", None, "PROLAPSE"),
            ("10", None, None, "slight prolapse"),
            ("20", "9", "10", None),
            ("40", "34/10", None, None),
            ("50", "404", None, "fine"),
            *descendant_chain,
        )
    )
    expected = [("9", 0, "9"), ("10", 0, "10"), ("40", 1, "10")]
    expected += [(str(n), n - 19, "10") for n in range(20, 35)]
    assert bag(run_job("prolapse_descendants")) == bag(expected)


def test_reconcile_plates(given):
    run_job = given(
        roster=make_numbered_rows(
            "tag plate", ("1", "T1-A01"), ("t1", None), ("2", None), ("3", "T1-a1")
        ),
        plate_samples=make_numbered_rows(
            "source_file plate_id well_row well_col tag",
            *(("p", "T1", "A", "001", tag) for tag in ("t1", "2", "3", "4", "water")),
        ),
    )
    statuses = ["agrees", "unrecorded", "differs", "not_in_roster"]
    assert bag(run_job("reconcile_plates")) == bag(
        zip([1, 2, 3, 4], "1234", [2, 1, 1, 0], statuses)
    )


def test_assign_wells(given):
    excluded_rows = [
        ("A", "ins21", "het", None),
        ("A", "ins21", None, "f.d."),
        (None, "ins21"),
    ]
    run_job = given(
        roster=make_numbered_rows(
            "cage lineage genotype dod", *excluded_rows, *[("A", "x ins21")] * 97
        )
    )
    row_id_by_well = {
        tuple(row.values())[:3]: row["row_id"]
        for row in collect_dicts(run_job("assign_wells"))
    }
    wells_to_check = [
        (1, "A", "01"),
        (1, "H", "01"),
        (1, "A", "02"),
        (1, "H", "12"),
        (2, "A", "01"),
    ]
    assert [row_id_by_well[well] for well in wells_to_check] == [4, 11, 12, 99, 100]
    assert len(row_id_by_well) == 192 and row_id_by_well[2, "B", "01"] is None


def test_resequencing_list(given, out):
    rows = [
        ("99", "T2-A10"),
        (None, "T2-A2"),
        ("t1", "T1-B1"),
        ("100", "T2"),
        ("1", "t1-A1"),
    ]
    run_job = given(roster=make_numbered_rows("tag plate", *rows))
    ranks_df = run_job("resequencing_list", out, pattern="^T").select(
        "row_id", "rank_no"
    )
    assert bag(ranks_df) == bag([(4, 1), (1, 2), (3, 3), (2, 4)])
    assert report(out, "resequencing_by_well", "row_id") == [
        ("3",),
        ("2",),
        ("1",),
        ("4",),
    ]


def test_frozen_sperm_stock_deduplicates_donors(given):
    columns = "lineage tag dod plate"
    run_job = given(
        roster=make_numbered_rows(
            columns,
            *[("a", "t1", "sperm", None), ("a", None, "sperm", None)] * 2,
            (None, "2", "Sperm frozen", None),
            ("a", "3", "hold", None),
        ),
        roster_archive=make_numbered_rows(columns, ("a", "1", "sperm", "T1")),
    )
    stock_df = run_job("frozen_sperm_stock").select(
        "lineage", "animals", "n_tag", "n_plate"
    )
    assert bag(stock_df) == bag([("a", 3, 1, 1), (None, 1, 1, 0)])


def test_check_inheritance(given, out):
    columns = "tag genotype father mother lineage"
    run_job = given(
        roster=make_numbered_rows(
            columns,
            ("1", "f/f,cre-"),
            ("10", " f/+ ,cre-", "1", "2", "fCas9"),
            ("11", "+/+", "t1/1", "2", "fCas9"),
            ("12", "f/f,cre+", "1", "2", "fCas9"),
            ("13", "+/+,cre+", "1/3", "2", "fCas9"),
            ("14", None, "1", "1", "fCas9"),
            ("15", "f/f", "1/404", "2", "fCas9"),
        ),
        roster_archive=make_numbered_rows(
            columns, ("1", "+/+"), ("2", "f/+,cre-"), ("3", "+/+,cre+")
        ),
    )
    assert bag(run_job("check_inheritance", out)) == bag(
        [
            (2, 1, 0, 0.5, 0.5, "consistent"),
            (3, 0, 0, 0.5, 0.5, "allele_conflict"),
            (4, 2, 0, 0.5, 0.5, "transgene_conflict"),
            (5, 0, 0.25, 0.5, 0.25, "consistent"),
            (6, None, 0, 0, 1, "untested"),
            (7, 2, None, None, None, "parents_unknown"),
        ]
    )
    assert report(out, "inheritance_conflicts", "tag") == [("11",), ("12",)]


def test_cull_plan(given, out, caplog):
    run_job = given(
        roster=make_numbered_rows(
            "cage tag sex dod",
            *[("A", "t1", "F", "disp"), ("A", "2", "M", "Dispensible")],
            *[
                ("B", "3", "F", "disp"),
                ("C", "4", "M", "disp"),
                ("C", None, "M", "disp"),
            ],
            *[("D", "5", "F", "disp"), ("D", "6", None, None), ("E", "7", "M", "disp")],
            *[("F", "8", "F", "hold"), ("B", "9", "M", "f.d.")],
        ),
        breeding_plans=make_numbered_rows(
            "source_file male", ("compositions2", "t1"), ("no tier", "t3")
        ),
        tag_requests=[(1, "please keep t7")],
    )
    assert bag(run_job("cull_plan", out, cage_limit=4)) == bag(
        [
            ("C", 2, 0, 0, "close", 1),
            ("B", 1, 0, 0, "close", 2),
            ("A", 1, 1, 1, "merge", 3),
            ("D", 1, 0, 1, "thin", None),
            ("E", 0, 1, 1, "keep", None),
        ]
    )
    assert (
        "".join(cage for (cage,) in report(out, "animals_to_cull", "cage")) == "CCBAD"
    )
    spared_rows = report(out, "spared_animals", "tag", "planned", "requested")
    assert spared_rows == [("t1", "true", "false"), ("7", "false", "true")]
    assert report(out, "cull_counts", "animals", "cages") == [("9", "6"), ("4", "4")]
    assert "should be reorganised" in caplog.text


def test_review_jobs_apply_custom_patterns_and_lineage_rules(given, out):
    run_job = given(
        roster=make_numbered_rows(
            "cage tag lineage dod sex dob",
            ("r.1 Lab", "1", "my-X", "disp", "F", "2021-07-01"),
            ("r.1 Lab", "2", None, "f.d.", "F", "2021-07-01"),
            ("lab 2", "3", "x", None, "F", "2021-10-01"),
            ("lab 2", "4", "x", "Gone"),
            ("RX1", "5", "x", None),
        )
    )
    colony_options = {"dead_pattern": "gone", "rooms": ["R.1", "LAB"], "cage_limit": 2}
    lineage_options = {"lineage_rules": {"X": "y", "y": "Z"}}
    assert bag(
        run_job(
            "custom_review",
            out,
            **colony_options,
            **lineage_options,
            stock_lineage="^Z",
        )
    ) == bag(
        [
            ("lineage", "R.1", "Z", 1, 1, 1, False),
            ("lineage", "R.1", "NA", 1, 0, 1, False),
            ("lineage", "LAB", "Z", 1, 0, 1, False),
            ("room", "R.1", "*", 2, 1, 1, False),
            ("room", "LAB", "*", 1, 0, 1, False),
            ("colony", "*", "*", 3, 1, 2, True),
        ]
    )
    assert report(out, "review_counts", "animals") == [("5",), ("4",), ("3",)]
    assert report(out, "available_stock", "lineage", "tagged") == [("Z", "2")]
    assert ("my-X", "Z") in report(out, "lineage_spellings", "spelling", "lineage")
    assert report(out, "quarterly_census", "lineage", "total", sep=",") == [
        ("NA", "1"),
        ("Z", "2"),
    ]
    assert report(out, "status_totals", "status", "lineages")[-1] == ("f.d.", "NA")
    assert len(report(out, "FemaleCons", "cage")) == 2

    assert ("facility", 3, 2, True) in bag(run_job("colony_stats", **colony_options))
    assert bag(run_job("live_roster", dead_pattern="gone").select("tag")) == bag("1235")
    assert ("my-X", "Z") in bag(
        run_job("lineage_spellings", **lineage_options).select("lineage", "canonical")
    )
    assert bag(
        run_job("quarterly_census", **lineage_options).select("lineage", "total")
    ) == {("Z", 2): 2}
    assert bag(run_job("available_stock", lineage="^my").select("lineage")) == bag(
        [("my-X",)]
    )
    assert bag(run_job("colony_review")) == bag([("colony", "*", "*", 0, 0, 0, False)])


def test_roster_history(given, out):
    def jan(day: int) -> datetime:
        return datetime(2022, 1, day, tzinfo=UTC)

    def make_edit(edit_id: int, row_id: int, edit_day: int, cage: str | None) -> tuple:
        return (edit_id, row_id, jan(edit_day), jan(9), cage is None, None, cage)

    edits = [
        make_edit(1, 1, 1, "A"),
        make_edit(2, 1, 2, "X"),
        make_edit(3, 1, 2, "B"),
        make_edit(4, 1, 3, None),
    ]
    edits += [
        make_edit(5, 1, 4, None),
        make_edit(6, 1, 5, "B"),
        make_edit(7, 8, 1, None),
        make_edit(8, 9, 2, "C"),
    ]
    run_job = given(
        roster=make_numbered_rows("cage", ("A",), (None,)),
        roster_edits=edits[::-1] + edits[:3],
    )
    history_df = run_job("roster_history", out)
    assert bag(
        history_df.select("row_id", "version_no", "cage", "valid_from", "valid_to")
    ) == bag(
        [
            (1, 1, "A", None, jan(2)),
            (1, 2, "B", jan(2), jan(3)),
            (1, 3, "B", jan(5), None),
            (2, 1, None, None, None),
            (9, 1, "C", jan(2), None),
        ]
    )
    snapshot_df = run_job("roster_history", out, as_of=datetime(2022, 1, 3))
    assert bag(snapshot_df.select("row_id", "cage")) == bag([(2, None), (9, "C")])


def test_proposed_matings_avoid_siblings_and_plans_round_trip(spark, given, out):
    def make_litter(parent_tag: str, count: int) -> list[tuple]:
        shared_fields = (
            f"{count}E, 0I, 0S, 0ina",
            parent_tag,
            parent_tag,
            "A",
            "Cas9-x",
            "2021-08-01",
        )
        return [
            (parent_tag,),
            (f"{parent_tag}1", "M", *shared_fields),
            (f"{parent_tag}2", "F", *shared_fields),
        ]

    rows = make_litter("1", 9) + make_litter("2", 5)
    run_job = given(
        roster=make_numbered_rows(
            "tag sex genotype father mother cage lineage dob", *rows
        )
    )
    matings_df = run_job("propose_matings", out).select(
        "male", "female1", "female2", "kinship", "tier"
    )
    assert bag(matings_df) == bag([("11", "22", None, 0, 1), ("21", "12", None, 0, 2)])

    breeders_df = JOBS["breeder_list"](spark, out.path("211215-proposed_plans")).dropna(
        subset=["tag"]
    )
    assert bag(breeders_df.select("tag", "tier", "plan_lineage", "plan_date")) == bag(
        (tag, tier, "Cas9_x", date(2021, 12, 15))
        for tag, tier in [("11", 1), ("22", 1), ("21", 2), ("12", 2)]
    )
