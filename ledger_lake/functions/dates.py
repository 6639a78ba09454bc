"""Date expressions that are independent of the session time zone, ANSI mode and parser policy."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_lake.functions.text import as_column

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_DAY = 86_400


def parse_day(column: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for malformed or invalid dates."""
    text = as_column(column)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def date_key(column: Column | str) -> Column:
    """Format a date as a ``yyyyMMdd`` string."""
    return F.replace(as_column(column).cast("string"), F.lit("-"))


def utc_day(column: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(column) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def month_starts(start_date: Column, end_date: Column) -> Column:
    """Return the first day of each month from the start to the end month inclusive, if any."""
    start = month_start(start_date)
    month_diff = F.months_between(month_start(end_date), start).cast("int")
    months = F.transform(
        F.sequence(F.lit(0), month_diff), lambda i: F.add_months(start, i)
    )
    return F.when(month_diff >= 0, months).otherwise(F.array().cast("array<date>"))


def get_run_date(run_time: datetime) -> date:
    """Return the UTC run date. Naive datetimes are rejected, as the result would vary by host."""
    if run_time.tzinfo is None:
        raise ValueError("the run time needs a time zone")
    return run_time.astimezone(UTC).date()
