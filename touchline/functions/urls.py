"""Expressions for building URLs and extracting names from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def absolute_url(origin: str, href: Column) -> Column:
    """Concatenate the origin and href. The URL is not resolved, because stored pages are keyed by this exact string."""
    return F.concat(F.lit(origin), href)


def name_from_url(url: Column, marker: str) -> Column:
    """Strip `marker` from the last path segment and turn hyphens into spaces: `/x/Alpha-Town-Stats` -> `Alpha Town`."""
    segment = F.substring_index(url, "/", -1)
    return F.replace(F.replace(segment, F.lit(marker)), F.lit("-"), F.lit(" "))
