"""An exact edit similarity filter that is fast on long near-duplicate texts and uses only built-in Spark functions.

Levenshtein distance takes quadratic time. However, for any split of two texts, the distances of the left and right
parts sum to an upper bound on the full distance. Each pair is therefore halved repeatedly, at positions where both
texts match, until only short pieces differ. If their total distance is within the limit, the pair is similar. Only the
remaining pairs are compared in full, after stripping the common prefix and suffix, which do not affect the distance.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import evaluate_once

_MAX_SPLIT_ROUNDS = 10
_SHORT_PIECE_BYTES = 48
_SPACE_COUNT_THRESHOLD = 4
_ANCHOR_CHARS = 12
_EPSILON = 1e-9


def filter_similar_pairs(pairs_df: DataFrame, min_similarity: float) -> DataFrame:
    """Return the distinct rows where `text_a` and `text_b` have an edit similarity of at least `min_similarity`.

    Edit similarity is 1 - (Levenshtein distance / length of the longer text).
    """
    length_a = F.length("text_a")
    length_b = F.length("text_b")
    max_distance = max_edit_distance(F.greatest(length_a, length_b), min_similarity)
    pieces_df = pairs_df.filter(F.abs(length_a - length_b) <= max_distance).selectExpr(
        "*", "text_a as x", "text_b as y"
    )
    for _ in range(_MAX_SPLIT_ROUNDS):
        pieces_df = _split_long_pieces(pieces_df)
    filtered_df = pieces_df.filter("x != y or text_a = text_b")
    bounds_df = filtered_df.groupBy(*pairs_df.columns).agg(
        F.expr("sum(if(x = y, 0, levenshtein(x, y)))").alias("bound")
    )
    passes_exact_check = evaluate_once(
        _strip_common_affixes(),
        lambda parts: F.call_function("levenshtein", parts[0], parts[1], max_distance)
        >= 0,
    )
    return bounds_df.filter((F.col("bound") <= max_distance) | passes_exact_check).drop(
        "bound"
    )


def max_edit_distance(length: Column, min_similarity: float) -> Column:
    """Return the largest edit distance that satisfies `min_similarity`, given the length of the longer text."""
    return F.floor((1 - min_similarity + _EPSILON) * length).cast("int")


def _strip_common_affixes() -> Column:
    """Return an array of `text_a` and `text_b` with their common prefix and suffix removed."""
    texts = F.col("text_a"), F.col("text_b")
    min_length = F.least(*map(F.length, texts))

    def slice_texts(prefix_length: Column, suffix_length: Column) -> Column:
        return F.array(
            *(
                F.substr(
                    text,
                    prefix_length + 1,
                    F.length(text) - prefix_length - suffix_length,
                )
                for text in texts
            )
        )

    def strip_affixes(prefix_length: Column) -> Column:
        return evaluate_once(
            _common_affix_length(F.right, min_length - prefix_length),
            lambda suffix_length: slice_texts(prefix_length, suffix_length),
        )

    return evaluate_once(_common_affix_length(F.left, min_length), strip_affixes)


def _common_affix_length(
    get_affix: Callable[[str, Column], Column], limit: Column
) -> Column:
    """Find the length of the texts' common prefix (`F.left`) or suffix (`F.right`), up to `limit`, by binary search."""

    def try_extend(length: Column, step: Column, max_length: Column) -> Column:
        can_extend = (step <= max_length - length) & (
            get_affix("text_a", length + step) == get_affix("text_b", length + step)
        )
        return F.when(can_extend, length + step).otherwise(length)

    steps = F.expr(f"array({', '.join(str(1 << bit) for bit in reversed(range(31)))})")
    return evaluate_once(
        limit,
        lambda max_length: F.aggregate(
            steps, F.lit(0), lambda length, step: try_extend(length, step, max_length)
        ),
    )


def _split_long_pieces(pieces_df: DataFrame) -> DataFrame:
    """Split long, unequal pieces in two: `x` at its midpoint, and `y` where it matches the text after that midpoint.

    Use the match closest to the midpoint of `y`, falling back to that midpoint if there is no match nearby.
    """
    anchor_sql = f"substr(x, middle_x + 1, {_ANCHOR_CHARS})"
    ahead_sql = (
        f"length(substring_index(substr(y, middle_y + 1), {anchor_sql}, 1)) as ahead"
    )
    behind_sql = f"length(substring_index(substr(y, 1, middle_y + {_ANCHOR_CHARS}), {anchor_sql}, -1)) as behind"
    is_near_sql = (
        f"least(ahead, behind) <= least(middle_y, (middle_y >> 4) + {_ANCHOR_CHARS})"
    )
    halves_sql = """array(
        struct(substr(x, 1, middle_x) as x, substr(y, 1, cut) as y),
        struct(substr(x, middle_x + 1) as x, substr(y, cut + 1) as y)
    )"""
    passthrough_columns = [name for name in pieces_df.columns if name not in ("x", "y")]
    return (
        _with_midpoints(pieces_df)
        .selectExpr("*", ahead_sql, behind_sql)
        .selectExpr(
            "*",
            f"middle_y + if({is_near_sql}, if(ahead <= behind, ahead, -behind), 0) as cut",
        )
        .selectExpr(
            *passthrough_columns,
            f"inline_outer(nvl2(cut, {halves_sql}, array(struct(x, y))))",
        )
    )


def _with_midpoints(pieces_df: DataFrame) -> DataFrame:
    """Add `middle_x` and `middle_y`, which are null for pieces that do not need splitting.

    Midpoints use word counts where possible, so splits stay aligned even if a word is spelled differently throughout.
    """
    needs_split_sql = f"x != y and octet_length(x) > {_SHORT_PIECE_BYTES}"
    space_count_exprs = [
        f"if({needs_split_sql}, octet_length({side}) - octet_length(replace({side}, ' ')), null) as spaces_{side}"
        for side in "xy"
    ]
    midpoint_exprs = [f"""case least(spaces_x, spaces_y) >= {_SPACE_COUNT_THRESHOLD}
            when true then length(substring_index({side}, ' ', (spaces_{side} + 1) >> 1))
            when false then length({side}) >> 1
        end as middle_{side}""" for side in "xy"]
    return pieces_df.selectExpr("*", *space_count_exprs).selectExpr(
        "*", *midpoint_exprs
    )
