"""Strict date parsing and date helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if invalid."""
    return F.when(text.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}\z"), text).try_cast("date")


def written_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd, yyyy/MM/dd, dd/MM/yyyy, dd-MM-yyyy or dd.MM.yyyy date, returning null if invalid."""
    year_first = F.regexp_replace(
        text, r"^(\d{2})([/.-])(\d{2})\2(\d{4})\z", "$4-$3-$1"
    )
    return iso_date(
        F.regexp_replace(year_first, r"^(\d{4})/(\d{2})/(\d{2})\z", "$1-$2-$3")
    )


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def year_month(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    return date.cast("string").substr(1, 7)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000)
