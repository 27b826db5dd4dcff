"""Test column functions with worked examples and by fuzzing against pure-Python references."""

import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from cagebook.functions import dates, genotypes, status, tags, text, wells
from cagebook.functions.cohorts import COHORTS, cohort
from cagebook.functions.lineages import canonical_lineage
from cagebook.operators.cleaning import with_plate_positions
from cagebook.operators.genotypes import with_counts
from tests import by_hand
from tests.awkward import FULLWIDTH_DIGITS, FULLWIDTH_SPACE
from tests.helpers import collect_dicts, create_df

EXAMPLES = {
    tags.clean_tag: {
        "5001": "5001",
        "t5002": "5002",
        "51-52": "5152",
        "none": None,
        " 1.0": "1.0",
    },
    tags.tag_label: {"5001 ": "t5001", "water": "water", "12d": "12d", None: None},
    tags.planned_tag: {"t5": "5", "tt5t": "5", "T5": "T5", "t5 ": "5 ", "t": None},
    tags.first_parent_tag: {"t1/2": "1", "/2": None, "bought in": None, None: None},
    tags.mentioned_numbers: {f"t5001 and 05, 5001 {FULLWIDTH_DIGITS}": ["5001", "05"]},
    dates.parse_date: {
        "2/23/2021": date(2021, 2, 23),
        "1/2/98": date(2098, 1, 2),
        "5522": None,
        "2021-02-23 fd": None,
        "2/29/2021": None,
        "0000-01-01": None,
    },
    status.is_dead: {
        "F.D.": True,
        "faded": True,
        "MIA?": True,
        "mia ": False,
        "Dissected": False,
    },
    genotypes.mutation_score: {"score:7.5": 7.5, "score:NaN": None, "f/f": None},
    genotypes.allele: {"f/f,cre+,x": "f/f", "f/f": "f/f"},
    genotypes.transgene: {"f/f,cre+,x": "cre+,x", "f/f": None},
    wells.padded_col: {"7": "07", "112": "112", "": "00", None: None},
    text.spreadsheet_text: {"1-2": "'1-2", None: None},
    canonical_lineage: {
        "PB7": "1763PB#7",
        "ins21": "1685ins21#2",
        "PB#21": "PB#21",
        None: None,
    },
}

SPACES = ["", "", "", " ", "\t", "\n", "\xa0", "\x1f", FULLWIDTH_SPACE]
NUMBERS = [
    "1",
    "2",
    "02",
    "12",
    "29",
    "31",
    "00",
    "21",
    "2020",
    "2021",
    "",
    "1234567890",
]


def apply_column_function(spark, function, values) -> list:
    df = create_df(spark, "cell string", [(value,) for value in values])
    return [
        row["value"]
        for row in collect_dicts(df.select(function("cell").alias("value")))
    ]


def generate_fuzz_strings(*choices: list[str]) -> list[str]:
    """Generate synthetic strings by concatenating one random fragment from each list."""
    rng = random.Random(1)
    return ["".join(map(rng.choice, choices)) for _ in range(4000)]


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_worked_examples(spark, function):
    assert apply_column_function(spark, function, EXAMPLES[function]) == list(
        EXAMPLES[function].values()
    )


def test_fuzzed_dates_match_reference(spark):
    values = generate_fuzz_strings(
        SPACES, NUMBERS, ["-", "/", "/"], NUMBERS, ["-", "/", "/"], NUMBERS, SPACES
    )
    expected = [by_hand.parse_date(value) for value in values]
    assert sum(map(bool, expected)) > 100
    assert apply_column_function(spark, dates.parse_date, values) == expected


def test_fuzzed_tags_match_reference(spark):
    values = generate_fuzz_strings(
        SPACES, ["", "", "t", "-", "+"], NUMBERS, ["", ".", "-", "e"], NUMBERS, SPACES
    )
    cleaned_tags = apply_column_function(spark, tags.clean_tag, values)
    assert cleaned_tags == [by_hand.clean_tag(value) for value in values]
    assert apply_column_function(spark, tags.clean_tag, cleaned_tags) == cleaned_tags


def test_fuzzed_genotypes_match_reference(spark):
    segment_choices = [SPACES, NUMBERS, ["E,"] * 8 + [" I,", ",", "?,", ""]]
    values = generate_fuzz_strings(
        *segment_choices * 3,
        ["", "n=", "\n"],
        NUMBERS,
        ["ina", "ina", "", " (2)", "a,", " ,"],
    )
    counts_df = with_counts(
        create_df(spark, "genotype string", [(value,) for value in values])
    )
    actual = [
        ([row[name] for name in genotypes.COUNT_COLUMNS], not row["genotype_invalid"])
        for row in collect_dicts(counts_df)
    ]
    assert sum(is_valid for _, is_valid in actual) > 100
    assert actual == [by_hand.counts(value) for value in values]


def test_fuzzed_plate_positions_match_reference(spark):
    values = generate_fuzz_strings(
        *[["T1", "-", "-", "A", "b", "01", "0", " ", "\n", ""]] * 6
    )
    positions_df = with_plate_positions(
        create_df(spark, "plate string", [(value,) for value in values])
    )
    actual = [tuple(row.values()) for row in collect_dicts(positions_df.drop("plate"))]
    assert actual == [by_hand.parse_plate_position(value) for value in values]


def test_lineage_rules_are_applied_sequentially(spark):
    rules = {"a": "B1", "b": "C1", "c": "A1", "z": "B2"}
    actual = apply_column_function(
        spark, lambda column: canonical_lineage(column, rules), ["a", "B", "z", "q"]
    )
    assert actual == ["A1", "A1", "B2", "q"]


def test_fractional_week_bounds_do_not_widen_age_range(spark):
    def is_in_age_range(column):
        return dates.is_age_between(
            dates.parse_date(column), date(2019, 9, 16), (6.5, 9)
        )

    birth_dates = ["2019-07-14", "2019-07-15", "2019-08-01", "2019-08-02", None]
    assert apply_column_function(spark, is_in_age_range, birth_dates) == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_well_numbers_are_column_major_and_round_trip(spark):
    wells_df = spark.range(wells.WELLS_PER_PLATE).withColumns(wells.well_at("id"))
    rows = wells_df.withColumn(
        "number", wells.well_number("well_row", "well_col")
    ).collect()
    assert [row.well_row + row.well_col for row in rows[6:9]] == ["G01", "H01", "A02"]
    assert [row.number for row in rows] == list(range(96))


def test_cohorts_are_never_null(spark):
    all_null_df = create_df(
        spark, "lineage string, sex string, status string, birth_date date", [{}]
    )
    assert None not in all_null_df.select(*map(cohort, COHORTS)).first()
    with pytest.raises(ValueError, match="unknown cohort"):
        cohort("giraffes")


def test_utc_wall_time_ignores_session_time_zone(spark, configured):
    # New York DST edge cases: the first instant falls in the repeated hour, and the second's UTC
    # wall time falls in the skipped hour.
    instants = [
        datetime(2021, 11, 7, 6, 30, 1, 999999, tzinfo=UTC),
        datetime(2021, 3, 14, 2, 30, tzinfo=UTC),
    ]
    with configured({"spark.sql.session.timeZone": "America/New_York"}):
        df = create_df(spark, "at timestamp", [(instant,) for instant in instants])
        actual = df.select(dates.to_utc_wall_time(col("at")).cast("string")).collect()
    assert [row[0] for row in actual] == ["2021-11-07 06:30:01", "2021-03-14 02:30:00"]
