"""Parse the fixtures and shooting tables from stored HTML pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.cells import parse_date, parse_number
from touchline.operators.layout import repartition_if_small
from touchline.plans.site import SiteConfig
from touchline.sources.catalog import STATS
from touchline.sources.html import (
    first_tables_reader,
    heading_positions,
    headings,
    read_pages,
    explode_table_rows,
)

# Column headings as they appear on the site. Output column names are the lowercase equivalents.
FIXTURE_HEADINGS = (
    "Date",
    "Time",
    "Comp",
    "Round",
    "Venue",
    "Result",
    "GF",
    "GA",
    "Opponent",
    "Attendance",
    "Notes",
)
REQUIRED_FIXTURE_HEADINGS = ("Date", "Comp")
SHOOTING_HEADINGS = ("Date", "Sh", "SoT", "Dist", "FK", "PK", "PKatt")

_NUMERIC_COLUMNS = (*STATS, "attendance")


def cast_cell(column_name: str, text: Column) -> Column:
    """Cast cell text to the type of `column_name`, returning null if it cannot be parsed."""
    if column_name == "date":
        return parse_date(text)
    return parse_number(text) if column_name in _NUMERIC_COLUMNS else text


def with_typed_cells(rows: DataFrame) -> DataFrame:
    """Parse the date and numeric columns from their raw strings."""
    columns_to_cast = [
        name for name in rows.columns if name in ("date", *_NUMERIC_COLUMNS)
    ]
    return rows.withColumns(
        {name: cast_cell(name, F.col(name)) for name in columns_to_cast}
    )


def has_headings(table: Column, required_headings: Sequence[str]) -> Column:
    """Check whether the table contains all required headings."""
    return F.size(F.array_except(F.lit(list(required_headings)), headings(table))) == 0


def parse_table_rows(
    fetches: DataFrame, pattern: str, selected_headings: Sequence[str]
) -> DataFrame:
    """Parse the data rows of the first table matching `pattern` in each fetch, regardless of column order."""
    tables = read_pages(
        repartition_if_small(fetches.select("page_id", "html"), "page_id"),
        first_tables_reader({"table": pattern}),
    )
    return with_typed_cells(
        explode_table_rows(
            tables, "table", heading_positions(F.col("table"), selected_headings)
        ).drop("cells")
    )


def fixture_rows(fetches: DataFrame, site: SiteConfig = SiteConfig()) -> DataFrame:
    """Parse each fetch's fixtures table into typed rows."""
    return parse_table_rows(fetches, site.fixtures_pattern, FIXTURE_HEADINGS)


def shooting_rows(fetches: DataFrame, site: SiteConfig = SiteConfig()) -> DataFrame:
    """Parse each fetch's shooting table into typed rows."""
    return parse_table_rows(fetches, site.shooting_pattern, SHOOTING_HEADINGS)


def summarise_fixture_layouts(
    fetches: DataFrame, site: SiteConfig = SiteConfig()
) -> DataFrame:
    """Report how often and when each fixtures column layout was seen, and whether it has the required headings."""
    table = F.col("table")
    pages = repartition_if_small(fetches, "page_id").select("url", "fetched_at", "html")
    tables = read_pages(
        pages, first_tables_reader({"table": site.fixtures_pattern})
    ).filter(table.isNotNull())
    return tables.groupBy(F.array_join(headings(table), "|", "").alias("layout")).agg(
        F.count("*").alias("fetches"),
        F.count_distinct("url").alias("urls"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.bool_or(has_headings(table, REQUIRED_FIXTURE_HEADINGS)).alias("usable"),
    )
