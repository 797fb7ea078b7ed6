"""Incrementally maintain each team's form for its next match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.joins import union_by_name
from touchline.operators.latest import get_latest_rows
from touchline.plans.form import (
    FORM_WINDOW_SIZE,
    HISTORY_COLUMNS,
    MATCH_ORDER,
    form_columns_from_matches,
)
from touchline.sources.catalog import STATS
from touchline.streaming.job import StreamJob
from touchline.streaming.journal import Journal

_MATCH_TYPE = (
    "struct<date: date, row_id: bigint, "
    + ", ".join(f"{stat}: double" for stat in STATS)
    + ">"
)


class CurrentForm(StreamJob):
    """Maintains each team's match count and latest three matches, enough to compute form even with late-arriving rows.

    Each micro-batch is pre-aggregated to that shape before it is written, so hot keys do not inflate the state.
    """

    source = "match_log"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"team string, matches_seen bigint, latest array<{_MATCH_TYPE}>"
        self.teams = Journal(spark, f"{folder}/teams", schema, _aggregate_team_form)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*HISTORY_COLUMNS).dropna(subset=["team", "date"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        match_counts = batch.groupBy("team").agg(F.count("*").alias("matches_seen"))
        latest_matches = get_latest_rows(batch, ["team"], MATCH_ORDER, FORM_WINDOW_SIZE)
        latest_matches = latest_matches.select(
            "team", F.array(F.struct(*MATCH_ORDER, *STATS)).alias("latest")
        )
        self.teams.append(union_by_name([match_counts, latest_matches]), batch_id)

    def result(self) -> DataFrame:
        latest_matches = F.col("latest")
        last_played = F.array_max(latest_matches["date"]).alias("last_played")
        return self.teams.read().select(
            "team",
            "matches_seen",
            last_played,
            *form_columns_from_matches(latest_matches),
        )


def _aggregate_team_form(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates by team. The collected list is bounded at three matches per team per journal folder."""
    newest_first = F.sort_array(F.flatten(F.collect_list("latest")), asc=False)
    return parts.groupBy("team").agg(
        F.sum("matches_seen").alias("matches_seen"),
        F.slice(newest_first, 1, FORM_WINDOW_SIZE).alias("latest"),
    )
