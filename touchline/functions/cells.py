"""Strict parsers for text cells. Unlike Spark's casts, they return null for values such as `2022-1`, ` 7` or `1e3`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for a date, an integer, a plain decimal, and a decimal with optional thousands separators.
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
INTEGER = r"-?[0-9]+"
DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
GROUPED_DECIMAL = r"-?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})++)(?:\.[0-9]+)?"


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return text.rlike(rf"\A{pattern}\z")


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(matches_fully(text, DATE), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a number with optional thousands separators: `1,234` becomes 1234 and `1 (4)` becomes null."""
    return F.when(
        matches_fully(text, GROUPED_DECIMAL),
        F.replace(text, F.lit(",")).try_cast("double"),
    )


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a CSV field as string, date, int, bigint or double, returning null if it is invalid for that type."""
    if data_type == "string":
        return text
    pattern = {"date": DATE, "int": INTEGER, "bigint": INTEGER, "double": DECIMAL}[
        data_type
    ]
    return F.when(matches_fully(text, pattern), text.try_cast(data_type))
