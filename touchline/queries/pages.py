"""Queries for the links, HTML tables and link graph of the stored pages."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.layout import repartition_if_small
from touchline.plans import page_tables, site, site_graph
from touchline.sources.catalog import read_table, read_tables
from touchline.sources.html import extract_table_cells

PAGE_LOOKUP_SQL = """
with urls as (select url from site_pages union select start_url from leagues where start_url is not null),
current_pages as (
    select * from site_pages where status = 200 and html is not null
    qualify row_number() over (partition by url order by fetched_at desc, page_id desc) = 1
)
select url, (select count(*) from site_pages tried where tried.url = urls.url) as fetches,
    page_id, fetched_at, length(html)::int as html_chars
from urls left join current_pages using (url)
"""


def page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every known URL to its latest successful fetch; `page_id` is null if there is none.

    Returns one row per fetched URL or start URL. `fetches` counts all attempts. A fetch is successful if it has
    status 200 and a body. Timestamp ties are broken by the highest `page_id`.
    """
    return site.build_page_index(*read_tables(spark, data_dir, "leagues", "site_pages"))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the anchors from each fetched page in document order.

    Returns one row per `a` element in every fetch with a body, regardless of status. Entities in `href` are decoded.
    """
    return site.anchors(read_table(spark, data_dir, "site_pages"))


def standings_team_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract team URLs and full names from each fetched page's standings table.

    Returns one row per team link, including duplicates, numbered by `link_pos`. Only a page's first standings table
    is used, because later ones repeat the same teams.
    """
    return site.extract_team_links(read_table(spark, data_dir, "site_pages"))


def page_navigation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the previous-season and shooting log links from each fetched page.

    Returns one row per fetch with a body. Each URL comes from the first matching link, or is null if there is none.
    """
    links_df = site.extract_crawl_links(read_table(spark, data_dir, "site_pages"))
    return links_df.select("page_id", "url", "previous_url", "shooting_url")


def fixtures_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fetched page's fixtures table into typed rows.

    Returns one row per data row, including cup matches, unplayed matches and repeated headers. Columns are resolved
    by header; blank, missing and unparseable cells are null.
    """
    return page_tables.fixture_rows(read_table(spark, data_dir, "site_pages"))


def shooting_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fetched page's shooting table into typed rows, taking column names from the lower header row.

    Returns one row per data row, including the totals row, which has no date. Unparseable cells are null.
    """
    return page_tables.shooting_rows(read_table(spark, data_dir, "site_pages"))


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all HTML tables into cells with their headers, so that other statistics need no new parser.

    Returns one row per grid position of a non-blank data cell. A spanning cell is repeated at every position it
    covers, and hidden elements are ignored.
    """
    return extract_table_cells(
        repartition_if_small(
            read_table(spark, data_dir, "site_pages").select("page_id", "html"),
            "page_id",
        )
    )


def fixtures_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column layouts of the fixtures tables to track schema drift on the site.

    Returns one row per `layout` (the headers joined by `|`). A layout is `usable` if it has both Date and Comp.
    """
    return page_tables.summarise_fixture_layouts(
        read_table(spark, data_dir, "site_pages")
    )


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URLs to fetch next: those that the crawl needs and that have no usable page.

    `wanted_by` counts the current pages linking to the URL and can be used for prioritisation. `failed_fetches`
    counts the attempts so far and can be used for retry backoff.
    """
    return site_graph.build_crawl_frontier(
        *read_tables(spark, data_dir, "leagues", "site_pages")
    )


def season_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every season's standings page by traversing each league's previous-season links.

    Returns one row per league and season. Traversal stops at a URL with no stored page, which has a null `page_id`,
    or just before it would revisit a URL.
    """
    return site_graph.find_season_pages(
        *read_tables(spark, data_dir, "leagues", "site_pages")
    )


def page_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored page's link depth from the start pages; depth is null for unreachable pages.

    Returns one row per URL with a current page. Only hrefs that start with `/` are followed.
    """
    return site_graph.compute_page_depths(
        *read_tables(spark, data_dir, "leagues", "site_pages")
    )
