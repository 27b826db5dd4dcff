"""Expressions for manually entered dates, ages in weeks, and calendar periods."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    date_sub,
    datediff,
    floor,
    last_day,
    lit,
    make_dt_interval,
    regexp_replace,
    trunc,
    unix_seconds,
    when,
)

from cagebook.functions.reuse import built_once
from cagebook.functions.text import PADDING_PATTERN, ColumnOrName, as_column

_YEAR_PATTERN = r"(?!0000)(\d{4})"

# Accepted formats (M/d/yyyy, M/d/yy, yyyy-M-d or yyyy/M/d), each mapped to a yyyy-M-d replacement.
DATE_FORMATS = {
    rf"(\d\d?)/(\d\d?)/{_YEAR_PATTERN}": "$3-$1-$2",
    r"(\d\d?)/(\d\d?)/(\d\d)": "20$3-$1-$2",
    rf"{_YEAR_PATTERN}([-/])(\d\d?)\2(\d\d?)": "$1-$3-$4",
}
MAX_WEEKS = 1000


@built_once
def parse_date(text: ColumnOrName, forms: Mapping[str, str] = DATE_FORMATS) -> Column:
    """Parse a date in one of the given formats, returning null for invalid input.

    The format is validated before the cast, which on its own would accept ``5522`` and
    ``2021-02-23 fd``, and would incur the cost of an exception for every free-text value.
    """
    column = as_column(text)
    normalized = when(column.rlike(rf"^{_YEAR_PATTERN}-\d\d?-\d\d?\z"), column)
    for pattern, replacement in forms.items():
        anchored = rf"^{PADDING_PATTERN}{pattern}{PADDING_PATTERN}\z"
        normalized = normalized.when(
            column.rlike(anchored), regexp_replace(column, anchored, replacement)
        )
    return normalized.try_cast("date")


def month_end(day: ColumnOrName) -> Column:
    return last_day(day)


def quarter_end(day: ColumnOrName) -> Column:
    return last_day(add_months(trunc(day, "quarter"), 2))


def _weeks_to_days(weeks: ColumnOrName) -> Column:
    weeks = as_column(weeks)
    return when(weeks.between(0, MAX_WEEKS), weeks * 7)


def earliest_birth(on_date: ColumnOrName, max_weeks: ColumnOrName) -> Column:
    """Return the earliest birth date of an animal at most ``max_weeks`` old on ``on_date``."""
    return date_sub(on_date, floor(_weeks_to_days(max_weeks)).cast("int"))


def latest_birth(on_date: ColumnOrName, min_weeks: ColumnOrName) -> Column:
    """Return the latest birth date of an animal at least ``min_weeks`` old on ``on_date``."""
    return date_sub(on_date, ceil(_weeks_to_days(min_weeks)).cast("int"))


def is_age_between(
    birth_date: ColumnOrName, on_date: date, weeks: tuple[float, float]
) -> Column:
    """Check whether the age on ``on_date`` is within the inclusive (min, max) range of weeks."""
    min_weeks, max_weeks = weeks
    age_days = datediff(lit(on_date), birth_date)
    return coalesce(age_days.between(7 * min_weeks, 7 * max_weeks), lit(False))


def to_utc_wall_time(timestamp: ColumnOrName) -> Column:
    """Convert to a UTC ``timestamp_ntz`` in whole seconds, regardless of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return epoch + make_dt_interval(secs=unix_seconds(timestamp).cast("decimal(18, 6)"))
