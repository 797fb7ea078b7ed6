"""Data quality checks to run on the match log before training."""

from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import hour_from_text
from touchline.functions.values import all_not_null, finite_or_null
from touchline.operators.joins import join_aggregates
from touchline.plans.names import with_short_names
from touchline.sources.catalog import MATCH_KEY, STATS
from touchline.sources.tables import overwrite_tables


@dataclass(frozen=True)
class ValidationResult:
    """The full log, split into stored tables of valid rows and quarantined rows with their `problems`."""

    clean: DataFrame
    quarantine: DataFrame


def validate_log(log: DataFrame, output_dir: str) -> ValidationResult:
    """Write valid rows to `<output_dir>/clean` and invalid rows to `<output_dir>/quarantine`."""
    rules = _validation_rules()
    is_invalid = reduce(or_, rules.values()).eqNullSafe(True)
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    tables = {
        "clean": log.filter(~is_invalid),
        "quarantine": log.filter(is_invalid).withColumn("problems", failed_rules),
    }
    return ValidationResult(**overwrite_tables(tables, output_dir))


def check_completeness(log: DataFrame, leagues: DataFrame) -> DataFrame:
    """Compare each league season's row count with a full double round-robin and count incomplete teams and rounds."""
    unpivoted = log.filter(F.isnotnull("comp")).unpivot(
        ["comp", "season"], ["team", "round"], "kind", "label"
    )
    group_sizes = unpivoted.groupBy("comp", "season", "kind", "label").agg(
        F.count("*").alias("size")
    )
    # Aggregate to a histogram of group sizes to limit join fan-out when many leagues share a competition name.
    histogram = group_sizes.groupBy(
        "comp", "season", "kind", F.isnotnull("label").alias("named"), "size"
    ).count()

    def count_groups(kind: str, condition: Column) -> Column:
        return F.sum(
            F.when(
                (F.col("kind") == kind) & F.col("named") & condition, F.col("count")
            ).otherwise(0)
        )

    team_count = F.col("squads").cast("bigint")
    matches_per_team = 2 * (team_count - 1)
    row_count = F.sum(F.when(F.col("kind") == "team", F.col("size") * F.col("count")))
    return (
        histogram.join(leagues, "comp")
        .groupBy("league_id", "season", "squads")
        .agg(
            (team_count * matches_per_team).alias("expected_rows"),
            row_count.alias("log_rows"),
            (team_count * matches_per_team - row_count).alias("missing_rows"),
            count_groups("team", F.lit(True)).alias("teams"),
            count_groups("team", F.col("size") < matches_per_team).alias("short_teams"),
            count_groups("round", F.col("size") < team_count).alias("short_rounds"),
        )
        .drop("squads")
    )


def find_duplicate_keys(log: DataFrame) -> DataFrame:
    """Find duplicate (team, date) keys. One opponent suggests a duplicate load; several suggest a name collision."""
    key_counts = (
        log.filter(all_not_null(["team", "date"]))
        .groupBy("team", "date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("opponent").alias("opponents"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )
    return key_counts.filter(F.col("row_count") > 1)


def check_opponent_consistency(log: DataFrame, aliases: DataFrame) -> DataFrame:
    """For each row, count the other same-day rows that list its team as opponent, and those with the reversed score.

    Counts are aggregated before the join, which avoids a row-level self-join.
    """
    goals = {name: F.when(~F.isnan(name), F.col(name)) for name in ("gf", "ga")}
    dated_log = log.filter(F.isnotnull("date")).withColumns(goals)
    date_key = ["date", "new_team"]
    score_key = ["date", "new_team", "gf", "ga"]
    opponent_view = dated_log.select("date", "opponent", "ga", "gf").toDF(*score_key)

    df = with_short_names(dated_log.filter(F.isnotnull("team")), aliases)
    df = join_aggregates(
        df, opponent_view.groupBy(*date_key).agg(F.count("*").alias("naming")), date_key
    )
    df = join_aggregates(
        df,
        opponent_view.groupBy(*score_key).agg(F.count("*").alias("mirroring")),
        score_key,
    )

    is_self_match = F.col("new_team").eqNullSafe(F.col("opponent"))
    is_score_self_match = is_self_match & (F.col("gf") == F.col("ga")).eqNullSafe(True)
    counts = df.fillna(0, ["naming", "mirroring"]).select(
        "row_id",
        "new_team",
        (F.col("naming") - is_self_match.cast("int")).alias("partners"),
        (F.col("mirroring") - is_score_self_match.cast("int")).alias("mirrored"),
    )
    partners = F.col("partners")
    verdict = (
        F.when(partners == 0, "alone")
        .when(F.col("mirrored") == partners, "confirmed")
        .otherwise("unconfirmed")
    )
    return counts.withColumn("verdict", verdict)


def _validation_rules() -> dict[str, Column]:
    """Return each rule's failure condition by name. A condition that evaluates to null is not a failure."""
    stats = {name: finite_or_null(F.col(name)) for name in STATS}
    result = F.col("result")
    expected_sign = (
        F.when(result == "W", 1.0).when(result == "D", 0.0).when(result == "L", -1.0)
    )
    return {
        "missing_key": ~all_not_null(MATCH_KEY),
        "bad_time": ~hour_from_text(F.col("time")).isin(list(range(24))),
        "bad_result": expected_sign.isNull(),
        "result_conflict": F.signum(stats["gf"] - stats["ga"]) != expected_sign,
        "missing_stat": reduce(add, stats.values()).isNull(),
        "impossible_stat": F.least(
            *stats.values(), stats["sh"] - stats["sot"], stats["pkatt"] - stats["pk"]
        )
        < 0,
    }
