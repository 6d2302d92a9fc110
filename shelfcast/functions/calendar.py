"""Column expressions for retail calendar dates and events."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    format_string,
    month,
    quarter,
    raise_error,
    weekday,
    weekofyear,
    when,
    year,
)

# Sentinel category for "no event" in model inputs.
NO_EVENT = "NaN"
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def try_parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null if it is not a valid date."""
    return when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Like `try_parse_date`, but fail the job on an invalid date and report the value."""
    message = format_string("unreadable calendar date '%s', expected yyyy-MM-dd", text)
    return coalesce(try_parse_date(text), raise_error(message))


def date_parts(date: Column) -> dict[str, Column]:
    """Extract the weekday (Monday = 0), ISO week, month, quarter, year and day of month."""
    return {
        "wday": weekday(date),
        "week": weekofyear(date),
        "month": month(date),
        "quarter": quarter(date),
        "year": year(date),
        "mday": dayofmonth(date),
    }


def has_event(first_type: Column, second_type: Column) -> Column:
    """Check whether either event type is set. Nulls must already be filled with `NO_EVENT`."""
    return (first_type != NO_EVENT) | (second_type != NO_EVENT)
