"""Tests for the reports and tables that jobs write in addition to their returned result."""

from collections import Counter
from datetime import date
from operator import itemgetter

import pytest

from cagebook.operators.census import MAX_PERIODS
from cagebook.plans.census import write_pivoted_counts
from cagebook.schemas import COLUMN_PRESETS, ROSTER_COLUMNS
from tests import by_hand
from tests.by_hand import group_by
from tests.helpers import bag, read_report


def column(rows: list[dict], name: str, cast=str) -> list:
    return [cast(row[name]) for row in rows]


def sort_rows(rows: list[dict], *keys: str) -> list[dict]:
    return sorted(rows, key=lambda row: [(row[key] is None, row[key]) for key in keys])


def stringify_rows(rows: list[dict], columns) -> list[dict]:
    def format_value(value) -> str:
        text = "" if value is None else str(value)
        return text.lower() if isinstance(value, bool) else text

    return [{name: format_value(row[name]) for name in columns} for row in rows]


@pytest.mark.parametrize(
    ("name", "report", "sep", "order"),
    [
        ("female_consolidation", "FemaleCons", "\t", "cage status"),
        ("euthanasia_sheet", "euthanize_sheet", ",", "cage status"),
        ("surplus_report", "surplus_animals", "\t", "rank_no"),
        ("shipment_candidates", "packing_list", "\t", "sex lineage tag row_id"),
        ("tag_search", "requested_animals", ",", "lineage request_id row_id"),
        ("transgene_negative_samples", "transgene_negative_samples", "\t", "rank_no"),
        (
            "plate_sample_list",
            "plate_sample_list",
            "\t",
            "source_file well_col well_row row_id",
        ),
        ("plate_layout", "plate_layout", "\t", "source_file well_row"),
        ("plate_pick_list", "pick_list", "\t", "plate_id pick_no"),
    ],
)
def test_report_matches_sorted_result(run, name, report, sep, order):
    job = run(name)
    expected = stringify_rows(
        sort_rows(job.rows, *order.split()), job.result.column_names
    )
    assert job.report(report, sep) == expected


def test_all_cages_report_is_sorted_by_surplus_and_also_written_by_consolidation(run):
    lines = run("cage_summary").report("AllCages")
    fractions = column(run("cage_summary").rows, "disp_fraction", float)
    assert column(lines, "disp_fraction", float) == sorted(fractions, reverse=True)
    assert run("female_consolidation").report("AllCages") == lines


def test_cage_digest_covers_every_cage(run):
    digest = run("surplus_report").report("cage_digest")
    assert digest == stringify_rows(
        sort_rows(run("cage_summary").rows, "cage"), digest[0]
    )


def test_roster_row_and_genotype_reports_omit_key_columns(run):
    job = run("plate_roster_rows")
    wells = sort_rows(job.rows, "source_file", "well_col", "well_row", "row_id")
    assert job.report("plate_roster_rows") == stringify_rows(
        wells, COLUMN_PRESETS["master"]
    )
    job = run("transfer_genotypes")
    columns = ["tag", "genotype", "hgrna_total", "hgrna_active"]
    assert job.report("transfer_genotypes") == stringify_rows(
        sort_rows(job.rows, "row_id"), columns
    )


@pytest.mark.parametrize(
    ("name", "period"),
    [("monthly_census", "month_end"), ("quarterly_census", "quarter_end")],
)
def test_wide_census_pivots_by_period_and_fills_missing_with_dashes(run, name, period):
    job = run(name)
    periods = sorted(set(column(job.rows, period)))
    expected = [
        {"lineage": lineage, "sex": sex}
        | dict.fromkeys(periods, "-")
        | {str(row[period]): str(row["animals"]) for row in rows}
        | {"total": str(rows[0]["total"])}
        for (lineage, sex), rows in group_by(
            job.rows, itemgetter("lineage", "sex")
        ).items()
    ]
    assert bag(job.report(name, ",")) == bag(expected)


@pytest.mark.parametrize("n_merged", [0, 50])
def test_long_census_lists_all_periods_only_when_some_are_merged(spark, out, n_merged):
    total = MAX_PERIODS + n_merged
    rows = [
        {
            "lineage": "a",
            "month_end": date(2000 + n, 1, 31),
            "animals": 1,
            "total": total,
        }
        for n in range(total)
    ]
    births = spark.createDataFrame(
        rows, "lineage string, month_end date, animals long, total long"
    )
    write_pivoted_counts(out, "births", births, ["lineage"], "month_end")
    lines = read_report(out.path(out.dated("births_long")), ",")
    assert lines == (stringify_rows(rows, births.columns) if n_merged else [])


def test_births_by_lineage_cover_all_ages(run):
    live_rows = [row for row in run("live_roster").rows if row["birth_date"]]
    lines = run("monthly_census").report("lineage_births", ",")
    expected = Counter(
        row["lineage"] for row in live_rows if row["lineage"] is not None
    )
    assert {line["lineage"]: int(line["total"]) for line in lines} == expected


@pytest.mark.parametrize(
    ("name", "report", "keys", "counts"),
    [
        ("transfer_manifest", "transfer_members", "status", "cages tags lineages"),
        ("surplus_stock", "surplus_stock_members", "status lineage", "cages"),
        ("status_inventory", "status_inventory_tags", "lineage status", "tags"),
        (
            "genotype_summary",
            "genotype_members",
            "sex status allele transgene",
            "tags cages",
        ),
    ],
)
def test_member_lists_are_complete(run, name, report, keys, counts):
    job, keys = run(name), keys.split()
    member_counts = Counter(
        (*map(line.get, keys), line["field"] + "s") for line in job.report(report)
    )
    for row in job.rows:
        assert all(
            member_counts[*map(row.get, keys), count_col] == row[count_col]
            for count_col in counts.split()
        )


def test_clean_roster_writes_all_columns_and_row_counts(run):
    job = run("clean_roster")
    assert set(ROSTER_COLUMNS) <= job.table("clean_roster")[0].keys()
    loaded, on_site = job.report("clean_roster_counts")
    assert int(loaded["animals"]) > int(on_site["animals"]) == len(job.rows)


def test_validation_splits_roster_into_quarantined_and_valid_rows(run, tables):
    job = run("validate_roster")
    quarantined = job.table("roster_quarantine")
    problems = [
        (row["row_id"], name)
        for row in quarantined
        for name in row.pop("problems").split("|")
    ]
    assert bag(problems) == bag(job.rows)
    assert bag(quarantined + job.table("roster_sound")) == bag(tables["roster"])
    counts = {
        line["problem"]: int(line["lines"]) for line in job.report("roster_problems")
    }
    assert counts == Counter(column(job.rows, "problem"))


def test_status_counts_cover_every_living_animal(run):
    live_rows = run("live_roster").rows
    lines = run("status_crosstab").report("status_counts")
    actual = {(line["cage"], line["status"]): int(line["animals"]) for line in lines}
    assert actual == Counter((row["cage"], row["status"]) for row in live_rows)
    totals = run("status_inventory").report("status_totals")
    cage_counts = Counter(status for _, status in actual)
    assert {line["status"]: int(line["cages"]) for line in totals} == cage_counts


def test_top_surplus_report_is_partitioned_by_lineage_pattern(run):
    job = run("top_surplus_per_lineage")
    for pattern, rows in group_by(job.rows, "pattern").items():
        lines = job.report(f"top_surplus/pattern={pattern.replace('#', '%23')}")
        assert column(lines, "row_id") == column(sort_rows(rows, "rank_no"), "row_id")


def test_duplicate_wells_are_reported(run):
    keys = ["source_file", "well_row", "well_col"]
    duplicates = [row for row in run("plate_sample_list").rows if row["duplicate_well"]]
    lines = run("plate_layout").report("shared_wells")
    actual = {tuple(map(line.get, keys)): int(line["samples"]) for line in lines}
    assert actual == Counter(tuple(map(row.get, keys)) for row in duplicates)


def test_side_outputs_are_consistent_with_results(run, tables):
    job = run("plate_pick_list")
    assert sum(column(job.report("samples_per_row"), "samples", int)) == len(job.rows)
    job = run("breeder_ancestry")
    assert len(job.table("breeder_ancestors")) == sum(
        column(job.rows, "ancestors", int)
    )
    max_active = max(
        by_hand.count_active_alleles(row["genotype"])
        for row in by_hand.filter_living(tables["roster"])
    )
    assert column(
        run("genotype_maxima").report("colony_maxima"), "max_active", int
    ) == [max_active]


def test_marked_breeders_are_listed_by_cage(run):
    marked_cages = {
        row["cage"]
        for row in run("live_roster").rows
        if "pbfbreeder_tier1" in row["status"]
    }
    lines = run("breeder_marking_check").report("marked_breeders")
    assert set() < set(column(lines, "cage")) <= marked_cages
