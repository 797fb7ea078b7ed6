"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), 0
    )


def normalised_words(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens, dropping punctuation and whitespace."""
    # The redundant a-z range is a fast path: it is tried first, so most characters skip the Unicode category lookup.
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z[\p{L}\p{N}\p{M}]]+"), 0)


def document_key(seed: int = 0) -> Column:
    """Hash `doc_id` and `text` into a non-null key that distinguishes different texts with duplicate or null ids."""
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"), "text")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per element inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]
