"""Form features: rolling means of a team's statistics over its previous matches.

Each team's matches are ordered by date (nulls last), then by `row_id`. Windows span seasons and competitions.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.values import all_not_null, finite_or_null
from touchline.operators.latest import lookup_as_of
from touchline.operators.trailing import with_rolling_means
from touchline.plans.names import pair_opponents, with_short_names
from touchline.sources.catalog import GOAL_STATS, STATS
from touchline.sources.scratch import materialize

FORM_WINDOW_SIZE = 3
MATCH_ORDER = ("date", "row_id")
HISTORY_COLUMNS = ("team", *MATCH_ORDER, *STATS)
FORM_SUFFIX = "_rolling"
FORM_COLUMNS = tuple(stat + FORM_SUFFIX for stat in STATS)


def compute_rolling_form(
    log: DataFrame,
    order: Sequence[str] = MATCH_ORDER,
    matches: int = FORM_WINDOW_SIZE,
    stats: Sequence[str] = STATS,
    names: Sequence[str] = (),
) -> DataFrame:
    """Add rolling means of `stats`, which may be any numeric columns, over each team's previous `matches` rows.

    Output columns use `names`, defaulting to `<stat>_rolling`. Rows with an incomplete window are dropped but still
    count as history for later rows. Split by date only afterwards, or the first rows of a split lose their history.
    """
    names = names or [stat + FORM_SUFFIX for stat in stats]
    stat_columns = {
        f"_stat_{index}": F.col(f"`{stat}`") for index, stat in enumerate(stats)
    }
    mean_specs = {f"{column}_mean": (column, matches) for column in stat_columns}
    df = with_rolling_means(
        log.dropna(subset="team").withColumns(stat_columns), ["team"], order, mean_specs
    )
    df = df.filter(all_not_null(mean_specs)).drop(*stat_columns, *names)
    return df.withColumnsRenamed(dict(zip(mean_specs, names, strict=True)))


def compute_form_by_window(
    log: DataFrame,
    stats: Sequence[str] = ("gf", "ga", "sot"),
    window_sizes: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Compute all `<stat>_<size>` rolling means in one pass. Each is null where its own window is incomplete."""
    mean_specs = {
        f"{stat}_{size}": (stat, size) for stat in stats for size in window_sizes
    }
    df = log.select("team", *MATCH_ORDER, *stats).dropna(subset="team")
    return with_rolling_means(df, ["team"], MATCH_ORDER, mean_specs).select(
        "row_id", *mean_specs
    )


def compute_form_by_venue_and_opponent(log: DataFrame) -> DataFrame:
    """Compute rolling goal means over previous matches, partitioned by (team, venue) and by (team, opponent)."""
    df = log.select("team", "venue", "opponent", *MATCH_ORDER, *GOAL_STATS).dropna(
        subset="team"
    )
    output_columns = []
    for prefix, column in (("venue", "venue"), ("rival", "opponent")):
        mean_specs = {
            f"{prefix}_{stat}": (stat, FORM_WINDOW_SIZE) for stat in GOAL_STATS
        }
        df = with_rolling_means(
            materialize(df, "form") if output_columns else df,
            ["team", column],
            MATCH_ORDER,
            mean_specs,
        )
        output_columns += [
            F.when(F.isnotnull(column), F.col(name)).alias(name) for name in mean_specs
        ]
    return df.select("row_id", *output_columns)


def join_opponent_form(log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Join each team's pre-match form (`_x`) to its opponent's (`_y`) for the same match."""
    form = compute_rolling_form(log.select(*HISTORY_COLUMNS, "opponent")).drop(*STATS)
    form = materialize(with_short_names(form, aliases).drop("team"), "form")
    suffixed_columns = [
        name + suffix for suffix in ("_x", "_y") for name in FORM_COLUMNS
    ]
    return pair_opponents(form, form).select(
        "row_id_x", "row_id_y", "date", *suffixed_columns
    )


def with_form_as_of(fixtures: DataFrame, log: DataFrame) -> DataFrame:
    """Add `matches_used`, `last_played` and `FORM_COLUMNS` from the team's latest log rows before the fixture date."""
    history = log.select(*HISTORY_COLUMNS)
    latest_matches = F.col("latest")
    form = lookup_as_of(
        fixtures, history, ["team"], "date", "row_id", FORM_WINDOW_SIZE
    ).select(
        "team",
        "date",
        F.size(latest_matches).alias("matches_used"),
        F.array_max(latest_matches["date"]).alias("last_played"),
        *form_columns_from_matches(latest_matches),
    )
    return fixtures.join(form, ["team", "date"], "left").fillna(0, "matches_used")


def form_columns_from_matches(matches: Column) -> list[Column]:
    """Compute `FORM_COLUMNS` from an array of a team's latest matches. All are null if a match or value is missing."""
    totals = [
        reduce(
            add,
            (F.get(matches[stat], position) for position in range(FORM_WINDOW_SIZE)),
        )
        for stat in STATS
    ]
    is_complete = reduce(and_, (finite_or_null(total).isNotNull() for total in totals))
    return [
        F.when(is_complete, total / FORM_WINDOW_SIZE).alias(name)
        for name, total in zip(FORM_COLUMNS, totals)
    ]
