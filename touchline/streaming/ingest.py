"""Streaming ingestion jobs for fetched pages, CSV files and scraped matches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.values import all_not_null
from touchline.operators.latest import get_latest_rows
from touchline.operators.layout import repartition_if_small
from touchline.plans import match_files
from touchline.plans.page_tables import cast_cell
from touchline.plans.site import SiteConfig, is_successful_fetch, get_latest_fetches
from touchline.sources.catalog import MATCH_KEY, SCHEMAS
from touchline.sources.html import first_tables_reader, heading_positions, read_pages
from touchline.sources.scratch import cached
from touchline.streaming.job import StreamJob
from touchline.streaming.journal import Journal


class PageIngest(StreamJob):
    """Maintains the fixtures from the latest successful fetch of each URL.

    The table has one row per URL, with the fixtures as an array, so a newer page replaces them all, and a page
    without fixtures still supersedes older fetches.
    """

    source = "site_pages"
    _HEADINGS = ("Date", "Comp", "Venue", "Opponent", "Result", "GF", "GA")
    _SCHEMA = (
        "url string, fetched_at timestamp, page_id bigint, fixtures array<struct<date: date, comp: string, "
        "venue: string, opponent: string, result: string, gf: double, ga: double>>"
    )

    def __init__(
        self, spark: SparkSession, folder: str, site: SiteConfig = SiteConfig()
    ):
        super().__init__(spark, folder)
        self.site = site
        self.pages = Journal(spark, f"{folder}/pages", self._SCHEMA, get_latest_fetches)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def parse_fixture(cells: Column) -> Column:
            names = map(str.lower, self._HEADINGS)
            return F.struct(
                *(
                    cast_cell(name, F.get(cells, F.col("at")[name])).alias(name)
                    for name in names
                )
            )

        successful_fetches = repartition_if_small(batch, "page_id").filter(
            is_successful_fetch()
        )
        tables = read_pages(
            successful_fetches,
            first_tables_reader({"table": self.site.fixtures_pattern}),
        )
        positions = (
            pos.alias(name)
            for name, pos in heading_positions(F.col("table"), self._HEADINGS).items()
        )
        pages = tables.withColumn("at", F.struct(*positions)).select(
            "url",
            "fetched_at",
            "page_id",
            F.transform("table.rows", parse_fixture).alias("fixtures"),
        )
        self.pages.append(pages, batch_id)

    def result(self) -> DataFrame:
        fixtures = self.pages.read().select(
            "url", F.posexplode("fixtures").alias("row_pos", "fixture"), "page_id"
        )
        return fixtures.select("url", "row_pos", "page_id", "fixture.*")


class CsvIngest(StreamJob):
    """Appends valid records from incoming CSV files, quarantines invalid ones, and writes a load receipt per file."""

    source = "match_files"
    _RECEIPT_SCHEMA = (
        "file_id bigint, file_name string, good_records bigint, bad_records bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.matches = Journal(spark, f"{folder}/matches", match_files.LOADED_SCHEMA)
        self.quarantine = Journal(
            spark, f"{folder}/quarantine", match_files.QUARANTINE_SCHEMA
        )
        self.receipts = Journal(spark, f"{folder}/receipts", self._RECEIPT_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(match_files.validate_records(batch)) as records:
            self.matches.append(match_files.filter_valid_records(records), batch_id)
            self.quarantine.append(
                match_files.filter_invalid_records(records), batch_id
            )
            # Write receipts last, so that a receipt guarantees the file's records are committed.
            self.receipts.append(match_files.receipts(records), batch_id)

    def result(self) -> DataFrame:
        return self.receipts.read()


class MatchUpsert(StreamJob):
    """Upserts the latest version of each match and counts its distinct versions.

    All version IDs are stored in a separate table, and rows with a null key are quarantined. All three tables
    deduplicate their rows, so a batch never has to read them, and redelivery is idempotent.
    """

    source = "match_updates"
    _VERSION_SCHEMA = "team string, date date, opponent string, update_id bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.matches = Journal(
            spark, f"{folder}/matches", SCHEMAS[self.source], _get_latest_match_versions
        )
        self.versions = Journal(
            spark, f"{folder}/versions", self._VERSION_SCHEMA, lambda df: df.distinct()
        )
        self.quarantine = Journal(
            spark, f"{folder}/quarantine", SCHEMAS[self.source], _deduplicate_updates
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        has_valid_key = all_not_null(MATCH_KEY)
        self.quarantine.append(batch.filter(~has_valid_key), batch_id)
        self.versions.append(batch.filter(has_valid_key), batch_id)
        self.matches.append(batch.filter(has_valid_key), batch_id)

    def result(self) -> DataFrame:
        matches = self.matches.read()
        version_counts = (
            self.versions.read().groupBy(*MATCH_KEY).agg(F.count("*").alias("versions"))
        )
        return matches.join(version_counts, list(MATCH_KEY)).select(
            *matches.columns, "versions"
        )


def _get_latest_match_versions(updates: DataFrame) -> DataFrame:
    return get_latest_rows(updates, MATCH_KEY, ["scraped_at", "update_id"])


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    return get_latest_rows(updates, ["update_id"], ["scraped_at"])
