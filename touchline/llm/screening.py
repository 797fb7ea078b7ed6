"""Prefilter candidate line pairs in the task that generates them, using only Spark built-ins.

Short lines share words and pieces by chance, so their candidate pairs grow quadratically with corpus size. These lines
carry their text through the join, so dissimilar pairs are pruned before the next shuffle. No similar pair is dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.edit_distance import max_edit_distance
from touchline.operators.joins import join_aggregates

# Both settings affect performance only, not the result.
_SHORT_BYTES = 256
_LINES_PER_BATCH = 2048


def short_text() -> Column:
    """Return `text` as `short` if it is small enough to shuffle and compare cheaply, otherwise null."""
    return F.when(F.octet_length("text") <= _SHORT_BYTES, F.col("text")).alias("short")


def batch_lines_by_key(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect `line`, `length` and `short` into `others` arrays by key, salting hot keys across multiple arrays."""
    hot_keys = (
        lines.groupBy(*keys)
        .agg(F.ceil(F.count("*") / _LINES_PER_BATCH).alias("packs"))
        .filter("packs > 1")
    )
    salt = F.pmod(F.xxhash64("line"), F.col("packs")).alias("pack")
    others = F.expr(
        "collect_list(struct(line as other, length as other_length, short as other_short)) as others"
    )
    return (
        join_aggregates(lines, hot_keys, keys)
        .groupBy(*keys, salt)
        .agg(others)
        .drop("pack")
    )


def prefilter_pairs(candidates: DataFrame, similarity: float) -> DataFrame:
    """Explode `others` into (`line`, `other`) pairs, filtering on length and, for short texts, on edit distance."""
    max_edits = max_edit_distance(F.greatest("length", "other_length"), similarity)
    within_threshold = (
        F.call_function("levenshtein", F.col("short"), F.col("other_short"), max_edits)
        >= 0
    )
    may_match = (
        F.when(F.abs(F.col("length") - F.col("other_length")) > max_edits, False)
        .when(F.isnull("short") | F.isnull("other_short"), True)
        .otherwise(within_threshold)
    )
    return (
        candidates.select("line", "length", "short", F.inline("others"))
        .filter(may_match)
        .select("line", "other")
    )
