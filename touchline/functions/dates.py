"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.values import UNKNOWN

# One or two digits, followed by either the end of the string or a colon and more text.
_HOUR_PATTERN = r"(?s)\A *[0-9]{1,2}(?=:.|\z)"
_SECONDS_PER_DAY = 86_400


def hour_from_text(time: Column) -> Column:
    """The hour of `09:05` or `20:00 (21:00)`; -1 for null and for texts such as `TBC`, `16:` or `19.45`."""
    return F.coalesce(
        F.regexp_substr(time, F.lit(_HOUR_PATTERN)).cast("int"), F.lit(UNKNOWN)
    )


def day_of_week(date: Column) -> Column:
    """Return the weekday from 0 (Monday) to 6 (Sunday), or -1 for null."""
    return F.coalesce(F.weekday(date), F.lit(UNKNOWN))


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday of the UTC week containing the timestamp."""
    utc_date = F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
    return F.date_sub(utc_date, F.weekday(utc_date))


def quarter_number(date: Column) -> Column:
    """Encode the year and quarter as one integer, e.g. 20222 for May 2022."""
    return F.year(date) * 10 + F.quarter(date)
