"""Build the match log from stored pages.

The crawl follows links from a league's start page to each season's standings, then to each team's page and its
shooting page. Each successful fetch is parsed once, map-side, for its links and both tables. Every later step joins
the parsed data for all leagues at once, so no HTML is shuffled. A batch is one team link in one season.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.urls import name_from_url
from touchline.operators.graph import traverse_steps
from touchline.plans.page_tables import (
    REQUIRED_FIXTURE_HEADINGS,
    SHOOTING_HEADINGS,
    has_headings,
)
from touchline.plans.site import (
    FETCH_RECENCY,
    SiteConfig,
    extract_crawl_links,
    is_successful_fetch,
    get_latest_fetches,
)
from touchline.plans.site_graph import previous_season_edges
from touchline.plans.staged import (
    INGESTED,
    IngestResult,
    filter_ingested,
    join_shooting,
    report_ingest,
)
from touchline.sources.catalog import MATCH_COLUMNS, MATCH_SCHEMA
from touchline.sources.csv_folder import publish_csv, read_published_csv
from touchline.sources.html import (
    column_position,
    first_tables_reader,
    heading_positions,
    headings,
    explode_table_rows,
)
from touchline.sources.scratch import materialize
from touchline.sources.tables import Table, overwrite_table

logger = logging.getLogger(__name__)

DEFAULT_SEASONS = (2022, 2021)
BATCH_KEY = ("league_id", "season", "link_pos")
REPORT_COLUMNS = (*BATCH_KEY, "team_url", "outcome")

# Published CSV schema. The index is the fixture row's position; the last three columns complete the crawl sort key.
CSV_SCHEMA = (
    f"fixture_pos int, {MATCH_SCHEMA}, league_id bigint, link_pos int, shooting_pos int"
)
CSV_COLUMNS = ("fixture_pos", *MATCH_COLUMNS, "league_id", "link_pos", "shooting_pos")

_OPTIONAL_FIXTURE_COLUMNS = (
    "time",
    "round",
    "venue",
    "result",
    "gf",
    "ga",
    "opponent",
    "notes",
)


@dataclass(frozen=True)
class CrawlResult:
    """Crawl output: `batches` with their outcomes and page ids, and parsed `tables` keyed by `page_id`."""

    batches: DataFrame
    tables: DataFrame


def crawl_site(
    leagues: DataFrame,
    fetches: DataFrame,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    site: SiteConfig = SiteConfig(),
) -> CrawlResult:
    """Follow the links for the given seasons and validate each batch. Missing or malformed pages are not fatal."""
    return _crawl(
        leagues, materialize(parse_site(fetches, site), "pages"), seasons, site
    )


def build_log(
    leagues: DataFrame,
    fetches: DataFrame,
    output_dir: str,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    site: SiteConfig = SiteConfig(),
) -> IngestResult:
    """Build the match log and publish it as CSV at `<output_dir>/matches`, overwriting previous output.

    The CSV also includes any extra columns from the fixtures tables, aligned by lowercase heading.
    `<output_dir>/batches` records the outcome of every batch.
    """
    crawl = crawl_site(leagues, fetches, seasons, site)
    crawl = CrawlResult(
        overwrite_table(crawl.batches, f"{output_dir}/batches"), crawl.tables
    )
    extra_columns = _extra_columns(crawl)
    aliases = {
        f"further_{index}": column
        for index, column in enumerate(extra_columns.values())
    }
    matches = _extract_match_rows(crawl, aliases)
    publish_csv(
        matches.select(*CSV_COLUMNS, *aliases).toDF(*CSV_COLUMNS, *extra_columns),
        f"{output_dir}/matches",
    )
    published = read_log_csv(leagues.sparkSession, f"{output_dir}/matches")
    return report_ingest(
        published.select("league_id", *MATCH_COLUMNS),
        crawl.batches.select(*REPORT_COLUMNS),
    )


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest CSV published by `build_log`. `team` can be empty but is never null."""
    return read_published_csv(spark, path, CSV_SCHEMA).withColumn(
        "team", F.coalesce("team", F.lit(""))
    )


def build_log_by_season(
    leagues: DataFrame,
    fetches: DataFrame,
    output_dir: str,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    site: SiteConfig = SiteConfig(),
    stop_after: int | None = None,
) -> DataFrame:
    """Write the match log to the table `<output_dir>/match_log`, one season per commit, and return the table.

    Committed seasons are skipped and partially written seasons are rebuilt. `stop_after` limits the number of seasons
    per run, so a long backfill can be spread over several runs. The first run saves a snapshot of the parsed site at
    `<output_dir>/pages`. Later runs reuse it, so they skip parsing and see the same data.
    """
    spark = leagues.sparkSession
    log = Table(
        spark,
        f"{output_dir}/match_log",
        f"league_id bigint, {MATCH_SCHEMA}",
        F.col("season"),
    )
    report = Table(spark, f"{output_dir}/season_batches", partition=F.col("season"))
    committed_seasons = log.partitions()
    pages = Table(spark, f"{output_dir}/pages")
    for season in [
        season for season in dict.fromkeys(seasons) if season not in committed_seasons
    ][:stop_after]:
        if not pages.partitions():
            pages.replace(parse_site(fetches, site))
        crawl = _crawl(leagues, pages.read(), [season], site)
        report.replace(crawl.batches, [season])
        log.replace(
            _extract_match_rows(CrawlResult(report.read([season]), crawl.tables), {}),
            [season],
        )
        logger.info("season %d is complete", season)
    return log.read()


def parse_site(fetches: DataFrame, site: SiteConfig = SiteConfig()) -> DataFrame:
    """Parse each successful fetch's crawl links and its `fixtures` and `shooting` tables, and validate both tables."""
    table_reader = first_tables_reader(
        {"fixtures": site.fixtures_pattern, "shooting": site.shooting_pattern}
    )
    checks = {
        "fixtures_check": _validate_table(F.col("fixtures"), REQUIRED_FIXTURE_HEADINGS),
        "shooting_check": _validate_table(F.col("shooting"), SHOOTING_HEADINGS),
    }
    return extract_crawl_links(
        fetches.filter(is_successful_fetch()), site, table_reader
    ).withColumns(checks)


def _crawl(
    leagues: DataFrame, pages: DataFrame, seasons: Sequence[int], site: SiteConfig
) -> CrawlResult:
    links = get_latest_fetches(
        pages.select("url", *FETCH_RECENCY, "team_urls", "previous_url", "shooting_url")
    )
    batches = _discover_batches(leagues, materialize(links, "links"), seasons, site)
    batches = batches.join(
        _select_by_page(pages, "team_page_id", "fixtures_check"), "team_page_id", "left"
    )
    batches = batches.join(
        _select_by_page(pages, "shooting_page_id", "shooting_check"),
        "shooting_page_id",
        "left",
    )
    validated = batches.withColumn("outcome", _batch_outcome())
    return CrawlResult(
        validated.select(
            *REPORT_COLUMNS, "league_comp", "team", "team_page_id", "shooting_page_id"
        ),
        pages,
    )


def _discover_batches(
    leagues: DataFrame, links: DataFrame, seasons: Sequence[int], site: SiteConfig
) -> DataFrame:
    """Return one row per team link in each requested season, with its team and shooting page ids."""
    seeds = leagues.select(
        "league_id",
        F.col("comp").alias("league_comp"),
        F.col("start_url").alias("node"),
    )
    standings = traverse_steps(
        seeds.dropna(), previous_season_edges(links), site.current_season - min(seasons)
    )
    standings = standings.withColumn("season", site.current_season - F.col("hops"))
    team_links = (
        standings.filter(F.col("season").isin(*seasons))
        .join(links.select(F.col("url").alias("node"), "team_urls"), "node")
        .select(
            "league_id",
            "league_comp",
            "season",
            F.posexplode("team_urls").alias("link_pos", "team_url"),
        )
        .withColumn("team", name_from_url(F.col("team_url"), site.team_marker))
    )
    team_pages = links.select("url", "page_id", "shooting_url").toDF(
        "team_url", "team_page_id", "shooting_url"
    )
    shooting_pages = links.select("url", "page_id").toDF(
        "shooting_url", "shooting_page_id"
    )
    return team_links.join(team_pages, "team_url", "left").join(
        shooting_pages, "shooting_url", "left"
    )


def _validate_table(table: Column, required_headings: Sequence[str]) -> Column:
    """Return a struct of `has_columns` and `has_dates` flags, or null if the table is missing."""
    date_position = column_position(headings(table), "Date")
    has_dates = F.exists(
        table["rows"], lambda cells: F.get(cells, date_position).isNotNull()
    )
    check = F.struct(
        has_headings(table, required_headings).alias("has_columns"),
        has_dates.alias("has_dates"),
    )
    return F.when(table.isNotNull(), check)


def _batch_outcome() -> Column:
    fixtures_check = F.col("fixtures_check")
    shooting_check = F.col("shooting_check")
    return (
        F.when(F.isnull("team_page_id"), "no_team_page")
        .when(fixtures_check.isNull(), "no_fixtures_table")
        .when(F.isnull("shooting_url"), "no_shooting_link")
        .when(F.isnull("shooting_page_id"), "no_shooting_page")
        .when(shooting_check.isNull(), "no_shooting_table")
        .when(
            ~(fixtures_check["has_columns"] & shooting_check["has_columns"]),
            "missing_column",
        )
        .when(~(fixtures_check["has_dates"] & shooting_check["has_dates"]), "no_dates")
        .otherwise(INGESTED)
    )


def _select_by_page(pages: DataFrame, join_key: str, column: str) -> DataFrame:
    return pages.select(F.col("page_id").alias(join_key), column).dropna(subset=column)


def _ingested_tables(crawl: CrawlResult, join_key: str, column: str) -> DataFrame:
    """Join each ingested batch to one of its tables. Never broadcast: tables are far larger in memory than on disk."""
    return (
        filter_ingested(crawl.batches)
        .hint("shuffle_hash")
        .join(_select_by_page(crawl.tables, join_key, column), join_key)
    )


def _lowercase_headings() -> Column:
    return F.transform(headings(F.col("fixtures")), lambda heading: F.lower(heading))


def _extract_match_rows(
    crawl: CrawlResult, extra_columns: dict[str, Column]
) -> DataFrame:
    """Extract typed league matches from the ingested batches. `extra_columns` may reference `names` and `cells`."""
    fixtures = _ingested_tables(crawl, "team_page_id", "fixtures")
    fixtures = fixtures.select(
        *BATCH_KEY,
        "league_comp",
        "team",
        "fixtures",
        _lowercase_headings().alias("names"),
    )
    positions = heading_positions(F.col("fixtures"), REQUIRED_FIXTURE_HEADINGS)
    positions |= {
        name: column_position(F.col("names"), name)
        for name in _OPTIONAL_FIXTURE_COLUMNS
    }
    fixtures = explode_table_rows(fixtures, "fixtures", positions).filter(
        F.col("comp") == F.col("league_comp")
    )

    shooting = _ingested_tables(crawl, "shooting_page_id", "shooting").select(
        *BATCH_KEY, "shooting"
    )
    shooting = explode_table_rows(
        shooting, "shooting", heading_positions(F.col("shooting"), SHOOTING_HEADINGS)
    )
    return join_shooting(
        fixtures.withColumns(extra_columns).drop("names", "cells"), shooting, BATCH_KEY
    )


def _extra_columns(crawl: CrawlResult) -> dict[str, Column]:
    """Return expressions for the ingested fixtures columns outside the log schema, keyed by CSV column name."""
    tables = _select_by_page(crawl.tables, "team_page_id", "fixtures")
    names = tables.select(
        "team_page_id",
        F.array_except(_lowercase_headings(), F.lit(list(CSV_COLUMNS))).alias("names"),
    )
    names = names.join(
        filter_ingested(crawl.batches), "team_page_id", "left_semi"
    ).select(F.explode("names"))
    # Collect the distinct headings to the driver: they define the CSV schema, which is needed to plan the write.
    extra_names = sorted(name for (name,) in names.dropna().distinct().collect())
    return {
        name: F.get("cells", column_position(F.col("names"), name))
        for name in extra_names
    }
