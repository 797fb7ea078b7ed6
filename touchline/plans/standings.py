"""Point-in-time league standings before each match."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.values import all_not_null, finite_or_null
from touchline.operators.joins import join_aggregates, union_by_name
from touchline.operators.latest import get_latest_rows
from touchline.operators.layout import limit_task_rows
from touchline.sources.catalog import MATCH_KEY
from touchline.sources.scratch import materialize

POINTS = {"W": 3, "D": 1, "L": 0}

_LEAGUE_KEY = ("comp", "season")
_TEAM_KEY = (*_LEAGUE_KEY, "team")
_RANK_COLUMNS = ("points", "goal_diff")


def compute_pre_match_standings(match_log: DataFrame) -> DataFrame:
    """Compute each team's season-to-date `played`, `points`, `goal_diff` and `table_position` before each match day.

    Matches are deduplicated, keeping the last loaded row. Teams are ranked all season, and ties share a position.
    """
    dedup_key = ["comp", *MATCH_KEY]
    valid_rows = match_log.select(
        "row_id", "season", *dedup_key, "result", "gf", "ga"
    ).filter(all_not_null(dedup_key))
    with limit_task_rows(match_log):
        matches = materialize(
            get_latest_rows(valid_rows, dedup_key, ["row_id"]), "league-matches"
        )
        intervals = materialize(_build_standing_intervals(matches), "spells")
        standings = join_aggregates(
            matches, _with_table_position(intervals), [*_TEAM_KEY, "date"]
        )
        return materialize(
            standings.select(
                "row_id", *_TEAM_KEY, "date", "played", *_RANK_COLUMNS, "table_position"
            ),
            "standings",
        )


def _build_standing_intervals(matches: DataFrame) -> DataFrame:
    """Compute each team's pre-match running totals, valid for the interval (`after`, `date`] between match dates.

    The final interval is open-ended, with `datetime.date.max` as a sentinel. Rows are pre-aggregated by day, so
    window partition size is bounded by the number of dates.
    """
    points = F.create_map(
        *(F.lit(value) for entry in POINTS.items() for value in entry)
    )[F.col("result")]
    daily_aggs = {
        "played": F.count(points),
        "points": F.sum(points),
        "goal_diff": F.sum(
            F.when(
                points.isNotNull(),
                finite_or_null(F.col("gf")) - finite_or_null(F.col("ga")),
            )
        ),
    }
    team_days = union_by_name(
        [matches, matches.select(*_TEAM_KEY, F.lit(datetime.date.max).alias("date"))]
    )
    team_days = team_days.groupBy(*_TEAM_KEY, "date").agg(
        *(expr.alias(name) for name, expr in daily_aggs.items())
    )
    team_window = Window.partitionBy(*_TEAM_KEY).orderBy("date")
    preceding_window = team_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = [
        F.zeroifnull(F.sum(name).over(preceding_window)).cast(data_type).alias(name)
        for name, data_type in zip(daily_aggs, ("int", "int", "double"))
    ]
    return team_days.select(
        *_TEAM_KEY,
        "date",
        F.lag("date").over(team_window).alias("after"),
        *running_totals,
    )


def _with_table_position(intervals: DataFrame) -> DataFrame:
    """Add each interval's `table_position` as of its `date`, using a window rank to avoid a pairwise self-join.

    Each interval is also exploded to the other league match dates it covers. Those rows have a null `team` and are
    dropped after ranking.
    """
    calendars = intervals.filter(F.col("date") < datetime.date.max).groupBy(
        *_LEAGUE_KEY
    )
    calendars = calendars.agg(F.collect_set("date").alias("days"))
    idle_days_sql = "filter(nvl(days, array()), day -> day < date and (after is null or day > after))"
    snapshots = join_aggregates(intervals, calendars, _LEAGUE_KEY).withColumn(
        "day", F.expr(f"explode(array_append({idle_days_sql}, date))")
    )
    match_day_columns = [
        F.when(F.col("day") == F.col("date"), F.col(name)).alias(name)
        for name in ("team", "played")
    ]
    snapshots = snapshots.select(
        *_LEAGUE_KEY, F.col("day").alias("date"), *match_day_columns, *_RANK_COLUMNS
    )
    rank_window = Window.partitionBy(*_LEAGUE_KEY, "date").orderBy(
        *map(F.desc, _RANK_COLUMNS)
    )
    return snapshots.withColumn("table_position", F.rank().over(rank_window)).dropna(
        subset="team"
    )
