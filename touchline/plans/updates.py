"""Combine the match log with scraped updates and upcoming fixtures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import quarter_number
from touchline.functions.values import all_not_null
from touchline.operators.blocks import block_rows
from touchline.operators.joins import union_by_name
from touchline.operators.latest import get_latest_rows
from touchline.operators.layout import limit_task_rows
from touchline.sources.catalog import MATCH_COLUMNS, MATCH_KEY, MATCH_SCHEMA
from touchline.sources.tables import Table

_VERSION_SCHEMA = (
    f"{MATCH_SCHEMA}, origin string, origin_id bigint, scraped_at timestamp"
)


def build_calendar(
    match_log: DataFrame, updates: DataFrame, upcoming: DataFrame
) -> DataFrame:
    """Union the three tables into a common schema, tagging each row with its `origin` and `origin_id`."""
    sources = [
        (match_log, "log", "row_id"),
        (updates, "update", "update_id"),
        (upcoming, "upcoming", "fixture_id"),
    ]
    combined = union_by_name(_with_origin(*source) for source in sources)
    return combined.select(
        "origin", "origin_id", "src_index", "scraped_at", *MATCH_COLUMNS
    )


def log_to_versions(match_log: DataFrame) -> DataFrame:
    """Convert log rows to match versions. `scraped_at` is null, so any update takes precedence."""
    return (
        _with_origin(match_log, "log", "row_id")
        .withColumn("scraped_at", F.lit(None).cast("timestamp"))
        .drop("src_index")
    )


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Convert scraped updates to match versions."""
    return _with_origin(updates, "update", "update_id")


def get_latest_match_versions(versions: DataFrame) -> DataFrame:
    """Return the last scraped version per team, date and opponent, breaking ties by id and dropping null keys."""
    return get_latest_rows(
        versions.filter(all_not_null(MATCH_KEY)), MATCH_KEY, ["scraped_at", "origin_id"]
    )


class MatchStore:
    """Store the latest version of each match in `<folder>/matches` and null-key rows in `<folder>/quarantine`.

    Matches are partitioned by calendar quarter. The date is part of the match key, so a merge rewrites only
    the affected partitions. Readers see the previous snapshot until the merge commits.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.matches = Table(
            spark, f"{folder}/matches", _VERSION_SCHEMA, quarter_number(F.col("date"))
        )
        self.quarantine = Table(spark, f"{folder}/quarantine", _VERSION_SCHEMA)

    def load(self, match_log: DataFrame) -> None:
        """Overwrite both tables with a full load of the match log."""
        versions = log_to_versions(match_log)
        self.quarantine.replace(versions.filter(~all_not_null(MATCH_KEY)))
        with limit_task_rows(match_log):
            self.matches.replace(get_latest_match_versions(versions))

    def merge(self, updates: DataFrame) -> None:
        """Upsert scraped updates and quarantine null-key rows. Merges are idempotent and order-independent."""
        versions = updates_to_versions(updates)
        null_key_versions = versions.filter(~all_not_null(MATCH_KEY)).distinct()
        self.quarantine.append(
            null_key_versions.join(
                self.quarantine.read(), ["origin", "origin_id"], "left_anti"
            )
        )
        valid_versions = versions.filter(all_not_null(MATCH_KEY))
        with limit_task_rows(self.matches.read()):
            self.matches.merge(
                valid_versions,
                MATCH_KEY,
                get_latest_match_versions,
                block_rows(updates.sparkSession),
            )


def _with_origin(rows: DataFrame, origin: str, id_column: str) -> DataFrame:
    return rows.withColumn("origin", F.lit(origin)).withColumnRenamed(
        id_column, "origin_id"
    )
