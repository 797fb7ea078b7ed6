"""Configuration, fetch deduplication and link extraction for the statistics site."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.urls import absolute_url, name_from_url
from touchline.operators.joins import union_by_name
from touchline.operators.latest import get_latest_rows
from touchline.operators.layout import repartition_if_small
from touchline.sources.html import (
    PageReader,
    first_with_class,
    hrefs_containing,
    read_pages,
    tag_elements_reader,
)

FETCH_RECENCY = ("fetched_at", "page_id")


@dataclass(frozen=True)
class SiteConfig:
    """Base URL, selectors and patterns for the site. `current_season` is the season on each league's start page."""

    origin: str = "https://stats.example.com"
    standings_table: str = "table.stats_table"
    previous_class: str = "prev"
    team_path: str = "/squads/"
    team_marker: str = "-Stats"
    shooting_path: str = "all_comps/shooting/"
    fixtures_pattern: str = "Scores & Fixtures"
    shooting_pattern: str = "Shooting"
    current_season: int = 2022


def is_successful_fetch() -> Column:
    """Check whether a fetch returned HTTP 200 with a non-null body."""
    return (F.col("status") == 200) & F.col("html").isNotNull()


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each URL. Call this after parsing to avoid shuffling raw HTML."""
    return get_latest_rows(fetches, ["url"], FETCH_RECENCY)


def get_start_urls(leagues: DataFrame) -> DataFrame:
    """Return the `url` of each crawled league's start page."""
    return leagues.select(F.col("start_url").alias("url")).dropna()


def build_page_index(leagues: DataFrame, fetches: DataFrame) -> DataFrame:
    """List every known URL with its fetch count and latest successful fetch, even if a later fetch failed."""
    page_metadata = F.when(
        is_successful_fetch(),
        F.struct(*FETCH_RECENCY, F.length("html").alias("html_chars")),
    )
    url_records = union_by_name(
        [
            fetches.select("url", "page_id", page_metadata.alias("page")),
            get_start_urls(leagues),
        ]
    )
    url_stats = url_records.groupBy("url").agg(
        F.count("page_id").alias("fetches"), F.max("page").alias("page")
    )
    return url_stats.select(
        "url", "fetches", "page.page_id", "page.fetched_at", "page.html_chars"
    )


def anchors(fetches: DataFrame) -> DataFrame:
    """Extract `page_id`, `pos` and `href` for every anchor in each fetch. A missing `href` is null."""
    pages = read_pages(
        repartition_if_small(fetches.select("page_id", "html"), "page_id"),
        tag_elements_reader(),
    )
    return pages.select("page_id", F.posexplode("elements.href").alias("pos", "href"))


def extract_crawl_links(
    fetches: DataFrame, site: SiteConfig = SiteConfig(), *extra_readers: PageReader
) -> DataFrame:
    """Extract the links to crawl from each fetch that has a body.

    `team_urls` holds the team links in the first standings table, `previous_url` the first previous-season link,
    and `shooting_url` the first shooting log link. `extra_readers` add their columns in the same parsing pass.
    """
    pages = repartition_if_small(
        fetches.select("page_id", "url", "fetched_at", "html"), "page_id"
    )
    pages = read_pages(
        pages,
        tag_elements_reader("a", ("href", "class"), site.standings_table),
        *extra_readers
    )
    links = F.col("elements")
    team_hrefs = hrefs_containing(
        F.filter(links, lambda link: link["in_scope"]), site.team_path
    )
    return pages.withColumns(
        {
            "team_urls": F.transform(
                team_hrefs, lambda href: absolute_url(site.origin, href)
            ),
            "previous_url": absolute_url(
                site.origin, first_with_class(links, site.previous_class)["href"]
            ),
            "shooting_url": absolute_url(
                site.origin, F.get(hrefs_containing(links, site.shooting_path), 0)
            ),
        }
    ).drop("elements")


def extract_current_crawl_links(
    fetches: DataFrame, site: SiteConfig = SiteConfig()
) -> DataFrame:
    """Return the `extract_crawl_links` output for each URL's latest successful fetch."""
    return get_latest_fetches(
        extract_crawl_links(fetches.filter(is_successful_fetch()), site)
    )


def extract_team_links(
    fetches: DataFrame, site: SiteConfig = SiteConfig()
) -> DataFrame:
    """Extract team links from each fetch's standings table, with the full team name parsed from the URL."""
    links = extract_crawl_links(fetches, site).select(
        "page_id", F.posexplode("team_urls").alias("link_pos", "team_url")
    )
    return links.withColumn("team", name_from_url(F.col("team_url"), site.team_marker))
