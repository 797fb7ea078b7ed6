"""Join staged fixtures to shooting statistics within each batch (one team's season)."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import union_by_name
from touchline.operators.layout import limit_task_rows
from touchline.plans.page_tables import with_typed_cells
from touchline.sources.catalog import MATCH_COLUMNS, SHOOTING_STATS
from touchline.sources.scratch import materialize
from touchline.sources.tables import overwrite_table

logger = logging.getLogger(__name__)

INGESTED = "ingested"


@dataclass(frozen=True)
class IngestResult:
    """Match rows, each batch's `outcome`, and the ingested batch count, including batches with no league matches."""

    matches: DataFrame
    batches: DataFrame
    batches_ingested: int


def filter_ingested(batches: DataFrame) -> DataFrame:
    """Return only the successfully ingested batches."""
    return batches.filter(F.col("outcome") == INGESTED)


def report_ingest(matches: DataFrame, batches: DataFrame) -> IngestResult:
    """Log the ingested and skipped batch counts and return an `IngestResult`."""
    ingested_count, total_count = batches.agg(
        F.count_if(F.col("outcome") == INGESTED), F.count("*")
    ).first()
    logger.info(
        "ingested %d batches and skipped %d",
        ingested_count,
        total_count - ingested_count,
    )
    return IngestResult(matches, batches, ingested_count)


def join_shooting(
    fixtures: DataFrame, shooting: DataFrame, batch_key: Sequence[str]
) -> DataFrame:
    """Join fixtures to shooting rows on the batch key and raw date string, then parse dates and numbers.

    The date comparison is null-safe. The two `row_pos` columns are renamed to `fixture_pos` and `shooting_pos`.
    """
    fixtures = _with_null_safe_date_key(fixtures).withColumnRenamed(
        "row_pos", "fixture_pos"
    )
    shooting = _with_null_safe_date_key(shooting).withColumnRenamed(
        "row_pos", "shooting_pos"
    )
    shooting = shooting.select(*batch_key, "_day", "shooting_pos", *SHOOTING_STATS)
    return with_typed_cells(fixtures.join(shooting, [*batch_key, "_day"]).drop("_day"))


def ingest_staged_rows(
    fixtures: DataFrame, shooting: DataFrame, leagues: DataFrame, output_dir: str
) -> IngestResult:
    """Deduplicate raw staged rows and convert them to league matches with shooting statistics.

    A batch is skipped unless both tables have a non-null date. All outcomes are written to `<output_dir>/batches`.
    """
    batches = overwrite_table(
        _staged_outcomes(fixtures, shooting), f"{output_dir}/batches"
    )
    league_fixtures = fixtures.distinct().join(
        leagues, ["league_id", "comp"], "left_semi"
    )
    accepted_shooting = shooting.distinct().join(
        filter_ingested(batches), "batch_id", "left_semi"
    )
    matches = join_shooting(league_fixtures, accepted_shooting, ["batch_id"])
    columns = [
        "batch_id",
        "fixture_pos",
        "shooting_pos",
        "league_id",
        *MATCH_COLUMNS,
        "attendance",
    ]
    return report_ingest(matches.select(*columns), batches)


def find_unmatched_fixtures(
    fixtures: DataFrame, shooting: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Find staged league fixtures that have a result but no shooting row with the same batch and date string."""
    played = fixtures.filter(F.col("result").isin("W", "D", "L"))
    unmatched = (
        _with_null_safe_date_key(played)
        .join(_with_null_safe_date_key(shooting), ["batch_id", "_day"], "left_anti")
        .drop("_day")
    )
    # Deduplicate and filter by competition after the anti join, when few rows remain.
    with limit_task_rows(fixtures):
        unmatched = materialize(
            unmatched.join(leagues, ["league_id", "comp"], "left_semi").distinct(),
            "lost",
        )
    return unmatched.select(
        "batch_id",
        "row_pos",
        "season",
        "team",
        F.col("date").alias("date_text"),
        "opponent",
        "result",
    )


def _with_null_safe_date_key(rows: DataFrame) -> DataFrame:
    """Add a `_day` join key that wraps the date in a struct so that null dates compare equal."""
    return rows.withColumn("_day", F.struct("date"))


def _staged_outcomes(fixtures: DataFrame, shooting: DataFrame) -> DataFrame:
    has_date = F.col("date").isNotNull()
    staged_rows = union_by_name(
        [
            fixtures.withColumn("fixture", has_date),
            shooting.withColumn("shot", has_date),
        ]
    )
    outcome = (
        F.when(F.count("fixture") == 0, "no_fixtures_table")
        .when(F.count("shot") == 0, "no_shooting_table")
        .when(F.bool_or("fixture") & F.bool_or("shot"), INGESTED)
        .otherwise("no_dates")
    )
    return staged_rows.groupBy("batch_id").agg(outcome.alias("outcome"))
