"""Candidate generation for edit-similarity joins with no tokenization or false negatives, using only Spark built-ins.

If the longer text of a pair allows k edits, it is split into k + 1 pieces. At least one piece then occurs unchanged in
the other text, with no more edits on either side of it than there are pieces on that side (Li, Deng, Wang and Feng,
2011). The search for a piece is therefore limited to that distance from its original offset from either end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.edit_distance import max_edit_distance
from touchline.llm.screening import batch_lines_by_key, prefilter_pairs, short_text

_POSITION_BOUND_COLUMNS = ("start_min", "start_max", "rest_min", "rest_max")


def find_pivot_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pair each `line` with one `pivot` per piece, linking large near-duplicate groups without generating all pairs."""
    pieces = _split_into_pieces(texts, similarity)
    join_keys = ["piece", "length", *_POSITION_BOUND_COLUMNS]
    pivots = pieces.groupBy(*join_keys).agg(F.min("line").alias("pivot"))
    return (
        pieces.join(pivots.hint("merge"), join_keys)
        .filter("line != pivot")
        .select("line", "pivot")
    )


def find_candidate_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Return a superset of the `line` pairs whose `text` meets `similarity`, excluding pairs with the same `first`."""
    pieces = _split_into_pieces(texts, similarity).withColumns(
        {"group": F.col("first"), "longer": F.col("length")}
    )
    probes = _hash_substrings(texts, similarity).groupBy(
        "line", "first", "length", "short", "piece"
    )
    probes = probes.agg(
        F.min("start").alias("earliest"), F.max("start").alias("latest")
    )
    candidates = (
        probes.join(
            batch_lines_by_key(
                pieces, ["piece", "group", "longer", *_POSITION_BOUND_COLUMNS]
            ).hint("merge"),
            "piece",
        )
        .filter(
            (F.col("longer") - F.col("length")).between(
                0, max_edit_distance(F.col("longer"), similarity)
            )
        )
        .filter("latest >= start_min and earliest <= start_max")
        .filter(
            "length - earliest >= rest_min and length - latest <= rest_max and first != group"
        )
    )
    return prefilter_pairs(candidates, similarity)


def _hash_substrings(texts: DataFrame, similarity: float) -> DataFrame:
    """Hash the substrings at every `start`, for each piece `width` possible in this text or a similar, longer one."""

    def piece_widths(length: Column) -> Column:
        mean_width = length / (max_edit_distance(length, similarity) + 1)
        return F.array(F.floor(mean_width), F.ceil(mean_width))

    lengths = F.sequence("length", F.ceil(F.col("length") / similarity))
    substrings = F.regexp_extract_all(
        "text", F.format_string("(?=(.{%d})).", "width"), 1
    )
    return (
        texts.withColumn("length", F.length("text").cast("bigint"))
        .withColumn(
            "width",
            F.explode(F.array_distinct(F.flatten(F.transform(lengths, piece_widths)))),
        )
        .select(
            "line",
            "first",
            "length",
            short_text(),
            "width",
            F.posexplode(substrings).alias("start", "piece"),
        )
        .withColumn("piece", F.xxhash64("piece"))
    )


def _split_into_pieces(texts: DataFrame, similarity: float) -> DataFrame:
    """Return each distinct `piece` of each text, with bounds on its offset from the start and end of a similar text."""
    return (
        _hash_substrings(texts, similarity)
        .withColumn(
            "edits", max_edit_distance(F.col("length"), similarity).cast("bigint")
        )
        .withColumn("before", F.expr("(start * (edits + 1) + length - 1) div length"))
        .filter(
            "start = before * length div (edits + 1) and start + width = (before + 1) * length div (edits + 1)"
        )
        .groupBy("line", "first", "length", "short", "piece")
        .agg(
            F.expr("min(start - before) as start_min"),
            F.expr("max(start + before) as start_max"),
            F.expr("min(length - start - (edits - before)) as rest_min"),
            F.expr("max(length - start + (edits - before)) as rest_max"),
        )
    )
