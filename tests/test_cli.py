"""Test the command-line interface."""

from datetime import date

from cagebook import cli
from tests.helpers import read_report


def parse_args(*argv: str):
    return cli.build_parser().parse_args(argv)


def test_job_options_are_parsed_as_typed_flags():
    shipment_args = parse_args(
        "shipment_by_age", "in", "--on-date", "2020-01-02", "--male-weeks", "1", "2.5"
    )
    assert (shipment_args.on_date, shipment_args.male_weeks) == (
        date(2020, 1, 2),
        [1.0, 2.5],
    )
    import_args = parse_args(
        "import_roster_exports", "in", "--skip-lines", "2", "--no-drop-dead"
    )
    assert (import_args.skip_lines, import_args.drop_dead, import_args.sep) == (
        2,
        False,
        None,
    )


def test_parses_colony_specific_options():
    rule_flags = ["--lineage-rules", "b=B=1", "a=A"]
    review_args = parse_args(
        "custom_review",
        "in",
        *rule_flags,
        "--rooms",
        "X",
        "Y",
        "--dead-pattern",
        "gone"
    )
    assert list(review_args.lineage_rules.items()) == [("b", "B=1"), ("a", "A")]
    assert (review_args.rooms, review_args.dead_pattern, review_args.cage_limit) == (
        ["X", "Y"],
        "gone",
        200,
    )


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)


def test_result_is_written_as_dated_report(spark, colony, tmp_path):
    output_flags = ["--out", str(tmp_path), "--report-date", "2022-03-04"]
    cli.run(
        spark,
        parse_args(
            "select_cohort",
            colony,
            *output_flags,
            "--within",
            "male",
            "--outside",
            "pb"
        ),
    )
    rows = read_report(tmp_path / "220304-select_cohort")
    assert {row["sex"] for row in rows} == {"M", "m"}
    assert not any("PB#" in row["lineage"] for row in rows)


def test_ranked_result_is_written_in_rank_order(spark, colony, tmp_path):
    cli.run(spark, parse_args("freezer_samples", colony, "--out", str(tmp_path)))
    (report_path,) = tmp_path.glob("*-freezer_samples")
    ranks = [int(row["rank_no"]) for row in read_report(report_path)]
    assert ranks == list(range(1, len(ranks) + 1))


def test_result_is_printed_when_no_output_dir_is_given(spark, colony, capsys):
    cli.run(
        spark,
        parse_args("text_search", colony, "--column", "color", "--pattern", "^AGOUTI"),
    )
    assert "agouti" in capsys.readouterr().out
