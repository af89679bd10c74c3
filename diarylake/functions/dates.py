"""Date handling for diary documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A document's date must begin with a calendar day written yyyy-MM-dd.
ISO_DAY_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_day(text: Column) -> Column:
    """The calendar day at the start of ``text``, or NULL.

    Anything after the first ten characters (a time, an offset) is ignored
    with no zone conversion.  A leading space, a day-first form, missing
    dashes or an impossible day such as 2021-02-30 give NULL.
    """
    return F.when(
        text.rlike(ISO_DAY_PREFIX),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def day_text(day: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(day, "yyyy-MM-dd")


def period_of(day: Column) -> Column:
    """The storage period (month, ``yyyy-MM``) of a date."""
    return F.date_format(day, "yyyy-MM")


def row_period(day: Column, key: Column) -> Column:
    """Period of a row: the month of the day that its key names, else of its own date.

    So all rows of a day lie in the day's month, even those dated otherwise.
    """
    return F.coalesce(F.when(key.rlike(ISO_DAY_PREFIX), F.substring(key, 1, 7)), period_of(day))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to the hour in UTC, whatever the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
