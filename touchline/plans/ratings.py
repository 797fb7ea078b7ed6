"""Team ratings adjusted for opponent strength."""

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.names import with_short_names
from touchline.sources.scratch import reliable_checkpoint, materialize

POINTS = {"W": 1.0, "D": 0.5, "L": 0.0}
INITIAL_RATING = 1.0
# Each rating row holds an id and a double, so this caps the broadcast at 32 MB.
MAX_BROADCAST_TEAMS = 2_000_000


def compute_team_ratings(
    match_log: DataFrame, aliases: DataFrame, tolerance: float = 1e-5
) -> DataFrame:
    """Compute `match_rows` and `rating` (mean points plus half the mean opponent rating) per team short name.

    Ratings range from 0 to 2 and start at 1. Each iteration at least halves the error, so `tolerance` determines
    the iteration count. Iterations run on one pre-aggregated numeric row per team/opponent pair, not the full log.
    """
    matchups = materialize(_build_matchups(match_log, aliases), "meetings")
    teams = matchups.groupBy("new_team").agg(F.sum("rows").alias("match_rows"))
    teams = materialize(
        teams.withColumn("id", F.monotonically_increasing_id()), "teams"
    )
    weighted_matchups = (
        matchups.join(
            teams.select("new_team", "id").toDF("opponent", "opponent_id"),
            "opponent",
            "left",
        )
        .join(teams, "new_team")
        .select(
            "id",
            "opponent_id",
            *(
                (F.col(name) / F.col("match_rows")).alias(name)
                for name in ("points", "rows")
            ),
        )
    )
    weighted_matchups = materialize(weighted_matchups.hint("rebalance", "id"), "terms")
    should_broadcast = teams.count() <= MAX_BROADCAST_TEAMS

    rating_expr = F.sum(
        F.col("points")
        + F.col("rows") * F.coalesce("rating", F.lit(INITIAL_RATING)) / 2
    ).alias("rating")
    ratings = (
        weighted_matchups.withColumn("rating", F.lit(INITIAL_RATING))
        .groupBy("id")
        .agg(rating_expr)
    )
    for _ in range(1, ceil(-log2(tolerance))):
        opponent_ratings = reliable_checkpoint(ratings).toDF("opponent_id", "rating")
        opponent_ratings = (
            F.broadcast(opponent_ratings) if should_broadcast else opponent_ratings
        )
        ratings = (
            weighted_matchups.join(opponent_ratings, "opponent_id", "left")
            .groupBy("id")
            .agg(rating_expr)
        )
    return teams.join(ratings, "id").drop("id")


def _build_matchups(match_log: DataFrame, aliases: DataFrame) -> DataFrame:
    points = F.coalesce(
        *(F.when(F.col("result") == result, value) for result, value in POINTS.items())
    )
    played_matches = match_log.select(
        "team", "opponent", points.alias("points")
    ).dropna()
    matchups = played_matches.groupBy("team", "opponent").agg(
        F.count("*").alias("rows"), F.sum("points").alias("points")
    )
    return with_short_names(matchups, aliases).drop("team")
