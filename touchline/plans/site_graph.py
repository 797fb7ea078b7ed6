"""Link graph analysis of stored pages: the crawl frontier and reachability from the start pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.urls import absolute_url
from touchline.operators.graph import traverse_chains, compute_bfs_depths
from touchline.operators.joins import union_by_name
from touchline.operators.layout import repartition_if_small
from touchline.plans.site import (
    SiteConfig,
    extract_current_crawl_links,
    is_successful_fetch,
    get_latest_fetches,
    get_start_urls,
)
from touchline.sources.html import read_pages, tag_elements_reader
from touchline.sources.scratch import materialize


def build_crawl_frontier(
    leagues: DataFrame, fetches: DataFrame, site: SiteConfig = SiteConfig()
) -> DataFrame:
    """Return the start URLs and crawl link targets that have not yet been fetched successfully.

    Per-URL flags are unioned and counted in a single aggregation, so heavily linked URLs (hot keys) stay cheap.
    """
    target_urls = F.array_distinct(
        F.concat("team_urls", F.array("previous_url", "shooting_url"))
    )
    source_and_target_urls = F.posexplode(
        F.array_prepend(target_urls, F.col("url"))
    ).alias("pos", "url")
    url_references = (
        extract_current_crawl_links(fetches, site)
        .select(source_and_target_urls)
        .dropna()
    )
    url_flags = union_by_name(
        [
            url_references.select(
                "url",
                (F.col("pos") == 0).alias("stored"),
                (F.col("pos") > 0).alias("linked"),
            ),
            get_start_urls(leagues).withColumn("starts", F.lit(True)),
            fetches.select("url", F.lit(True).alias("fetched")),
        ]
    )
    url_stats = url_flags.groupBy("url").agg(
        F.count_if("linked").alias("wanted_by"),
        (F.count_if("starts") > 0).alias("is_start"),
        F.count_if("fetched").alias("failed_fetches"),
        (F.count_if("stored") > 0).alias("has_page"),
    )
    return url_stats.filter(
        ~F.col("has_page") & (F.col("is_start") | (F.col("wanted_by") > 0))
    ).drop("has_page")


def previous_season_edges(links: DataFrame) -> DataFrame:
    """Return the edges from each page to its previous-season page."""
    return links.select(
        F.col("url").alias("source"), F.col("previous_url").alias("target")
    ).dropna()


def find_season_pages(
    leagues: DataFrame, fetches: DataFrame, site: SiteConfig = SiteConfig()
) -> DataFrame:
    """Find each league's standings URLs by following previous-season links until they end or form a cycle.

    The season is derived by subtracting the hop count from `site.current_season`.
    """
    links = materialize(
        extract_current_crawl_links(fetches, site).select(
            "url", "page_id", "previous_url"
        ),
        "links",
    )
    seeds = leagues.select("league_id", F.col("start_url").alias("node")).dropna()
    chains = traverse_chains(
        seeds, ["league_id"], previous_season_edges(links)
    ).withColumnRenamed("node", "url")
    return chains.join(links, "url", "left").select(
        "league_id",
        (site.current_season - F.col("hops")).alias("season"),
        "url",
        "page_id",
    )


def compute_page_depths(
    leagues: DataFrame, fetches: DataFrame, site: SiteConfig = SiteConfig()
) -> DataFrame:
    """Compute each current page's BFS depth from the start pages over site-relative links; null if unreachable."""
    successful_fetches = repartition_if_small(
        fetches.filter(is_successful_fetch()).drop("status"), "page_id"
    )
    relative_hrefs = F.array_distinct(
        F.filter("elements.href", lambda href: href.startswith("/"))
    )
    pages = (
        read_pages(successful_fetches, tag_elements_reader())
        .withColumn("hrefs", relative_hrefs)
        .drop("elements")
    )
    pages = materialize(get_latest_fetches(pages), "pages")
    edges = pages.select("url", F.explode("hrefs").alias("href"))
    edges = edges.select(
        F.col("url").alias("source"),
        absolute_url(site.origin, F.col("href")).alias("target"),
    )
    depths = compute_bfs_depths(
        get_start_urls(leagues).toDF("node"), edges
    ).withColumnRenamed("node", "url")
    return pages.join(depths, "url", "left").select("url", "page_id", "depth")
