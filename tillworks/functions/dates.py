"""Calendar arithmetic on dates and ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is treated as midnight at the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(column).cast("date")


def strict_date(text: Column) -> Column:
    """Parse ``text`` as a date, returning null unless it is a valid date in exactly yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def anniversary(start_date: Column, years: int) -> Column:
    """Add ``years`` whole years to a date. 29 February maps to 1 March in non-leap years."""
    return F.date_add(
        F.add_months(F.trunc(start_date, "month"), 12 * years),
        F.dayofmonth(start_date) - 1,
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("bigint")


def quarter_label(timestamp: Column) -> Column:
    """Return a quarter label that sorts chronologically, such as 'y2021q2', or 'undated' for null."""
    year = F.lpad(F.year(timestamp).cast("string"), 4, "0")
    label = F.concat(F.lit("y"), year, F.lit("q"), F.quarter(timestamp).cast("string"))
    return F.coalesce(label, F.lit(UNDATED))
