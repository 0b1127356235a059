"""Date, time and named period expressions. Results are independent of the session time zone."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    expr,
    instr,
    lit,
    regexp_replace,
    rpad,
    struct,
    substring,
    translate,
    trunc,
    when,
)

from tillbook.functions.columns import ColumnOrName, as_column, case_lookup
from tillbook.functions.measures import is_missing

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND_PATTERN = r":[0-5][0-9](?:\.[0-9]+)?"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})"
    r"(?:T([01][0-9]|2[0-3])(?::?([0-5][0-9])(?::?([0-5][0-9])(?:[.,]([0-9]+))?)?)?)?\z"
)

_ROLLING_DAYS = (7, 15, 30, 90, 180)


class Period(NamedTuple):
    """An inclusive range of calendar dates."""

    start: date
    end: date

    def holds(self, moment: ColumnOrName) -> Column:
        """Check whether `moment` falls within the period.

        Spark rewrites the cast as a timestamp range filter and pushes it down to the Parquet scan.
        """
        # Use SQL literals because Python dates before the year 1000 cannot be passed to Spark.
        return (
            as_column(moment)
            .cast("date")
            .between(*(expr(f"DATE '{day}'") for day in self))
        )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 calendar date or local date-time (basic or extended); null if invalid."""
    text = as_column(text)
    reformatted = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$3-$4 $5:$6:$7.$8")
    zero_filled = regexp_replace(reformatted, "(?<=[ :.])(?![0-9])", "0")
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), zero_filled.try_cast("timestamp_ntz")
    )


def iso_text(moment: ColumnOrName) -> Column:
    """Format a timestamp as `2026-01-31T09:05:00`, with six fractional digits unless all are zero."""
    text = translate(as_column(moment).cast("string"), " ", "T")
    dot_position = instr(text, ".")
    return when(dot_position > 0, rpad(text, dot_position + 6, lit("0"))).otherwise(
        text
    )


def _extract_time_part(time_text: ColumnOrName, position: int) -> Column:
    text = as_column(time_text)
    is_valid = text.rlike(rf"\A{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}\z")
    return when(is_valid, substring(text, position, 2).try_cast("int"))


def clock_hour(time_text: ColumnOrName) -> Column:
    """Extract the hour from `HH:MM:SS` with optional fractional seconds; null if invalid."""
    return _extract_time_part(time_text, 1)


def seconds_since_midnight(time_text: ColumnOrName) -> Column:
    """Convert `HH:MM:SS` to whole seconds since midnight; null if invalid."""
    hours, minutes, seconds = (
        _extract_time_part(time_text, position) for position in (1, 4, 7)
    )
    return hours * 3600 + minutes * 60 + seconds


def _period_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start_date"), end.alias("end_date"))


def get_named_periods(today: Column) -> dict[str, Column]:
    """Map each period name to its `(start_date, end_date)`. Rolling periods exclude today."""
    yesterday = today - 1
    month_start = trunc(today, "month")
    year_start = trunc(today, "year")
    return {
        "today": _period_struct(today, today),
        "yesterday": _period_struct(yesterday, yesterday),
        **{
            f"last_{days}_days": _period_struct(today - days, yesterday)
            for days in _ROLLING_DAYS
        },
        "month_to_date": _period_struct(month_start, today),
        "last_month": _period_struct(add_months(month_start, -1), month_start - 1),
        "year_to_date": _period_struct(year_start, today),
        "last_year": _period_struct(add_months(year_start, -12), year_start - 1),
    }


def resolve_period(
    period_name: ColumnOrName,
    today: Column,
    start_text: ColumnOrName,
    end_text: ColumnOrName,
) -> Column:
    """Resolve a requested period to `(start_date, end_date)`; null if its custom dates are invalid.

    An unknown name, or a custom period with a missing date, defaults to today.
    """
    start = parse_iso_date(start_text)
    end = parse_iso_date(end_text)
    is_custom = (
        (as_column(period_name) == "custom")
        & ~is_missing(start_text)
        & ~is_missing(end_text)
    )
    custom_period = when(
        start.isNotNull() & end.isNotNull(), _period_struct(start, end)
    )
    named_period = coalesce(
        case_lookup(period_name, get_named_periods(today)), _period_struct(today, today)
    )
    return when(is_custom, custom_period).otherwise(named_period)
