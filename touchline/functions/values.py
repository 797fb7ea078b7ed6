"""Expressions for missing values, labels and ratios."""

from collections.abc import Iterable
from functools import reduce
from math import inf
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for a feature value that is missing, unparseable or unseen.
UNKNOWN = -1


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < inf, value)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def binary_label(value: Column, positive_class: str) -> Column:
    """Return 1 where the value equals `positive_class` and 0 otherwise, including for null."""
    return value.eqNullSafe(positive_class).cast("int")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def hash_bucket(value: Column, num_buckets: int) -> Column:
    """Hash the value to a deterministic bucket from 0 to `num_buckets - 1`."""
    return F.pmod(F.xxhash64(value), F.lit(num_buckets))
