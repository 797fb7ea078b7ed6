"""Extract links and tables from a DataFrame with an `html` column.

Python is used only to parse the markup, in Arrow batches, after which the `html` column is dropped. Link filtering,
column lookup and cell casting use Spark expressions. Rows with null `html` are filtered out.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from touchline.sources import markup

_TABLE_TYPE = "struct<header: array<array<string>>, rows: array<array<string>>>"
# Parsed pages use far more memory as Python objects than as Arrow data, so limit how many are held at a time.
_PAGE_BATCH_SIZE = 64


class PageReader(NamedTuple):
    """A page parser: `columns` is its DDL output schema, and `read` maps a page's HTML to values by column name."""

    columns: str
    read: Callable[[str], dict]


def read_pages(pages: DataFrame, *readers: PageReader) -> DataFrame:
    """Replace `html` with the output columns of all readers, in a single `mapInArrow` pass."""
    parsed_schema = StructType.fromDDL(", ".join(reader.columns for reader in readers))
    arrow_type = to_arrow_type(parsed_schema)

    def parse_page(html: str) -> dict:
        return {
            name: value
            for reader in readers
            for name, value in reader.read(html).items()
        }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGE_BATCH_SIZE):
                chunk = batch.slice(start, _PAGE_BATCH_SIZE)
                values = pa.array(
                    [parse_page(html.as_py()) for html in chunk["html"]], arrow_type
                )
                for field, column in zip(arrow_type, values.flatten()):
                    chunk = chunk.append_column(field, column)
                yield chunk.drop_columns("html")

    output_schema = StructType([*pages.drop("html").schema, *parsed_schema])
    return pages.where(F.col("html").isNotNull()).mapInArrow(
        parse_batches, output_schema
    )


def tag_elements_reader(
    tag: str = "a", attributes: Sequence[str] = ("href",), scope: str | None = None
) -> PageReader:
    """Build a reader for `elements`: the page's `tag` elements in document order, including hidden ones.

    Each has the requested attributes (null if missing) and an `in_scope` flag, which is true if it is inside the
    first element that matches `scope`, a selector of the form `tag` or `tag.class`.
    """

    def parse_page(html: str) -> dict:
        elements = markup.iter_elements(html, tag, scope)
        return {
            "elements": [
                (*map(values.get, attributes), in_scope)
                for values, in_scope in elements
            ]
        }

    fields = "".join(f"`{name}`: string, " for name in attributes)
    return PageReader(f"elements array<struct<{fields}in_scope: boolean>>", parse_page)


def first_with_class(elements: Column, css_class: str) -> Column:
    """Return the first element with the given CSS class (whole-word match), or null."""
    return F.get(
        F.filter(
            elements,
            lambda elem: F.array_contains(F.split(elem["class"], r"\s+"), css_class),
        ),
        0,
    )


def hrefs_containing(elements: Column, substring: str) -> Column:
    """Return the hrefs that contain `substring` (case-sensitive) in document order, keeping duplicates."""
    return F.filter(elements["href"], lambda href: href.contains(substring))


def all_tables_reader() -> PageReader:
    """Build a reader for `tables`: the `header` rows and data `rows` of every visible table."""

    def parse_page(html: str) -> dict:
        return {"tables": [(header, rows) for _, header, rows in markup.tables(html)]}

    return PageReader(f"tables array<{_TABLE_TYPE}>", parse_page)


def first_tables_reader(patterns: Mapping[str, str]) -> PageReader:
    """Build a reader with one column per `name: pattern` entry: the first visible table whose text matches, or null."""

    def parse_page(html: str) -> dict[str, tuple]:
        matched_tables: dict[str, tuple] = {}
        for text, header, rows in markup.tables(html):
            for name, pattern in patterns.items():
                if name not in matched_tables and re.search(pattern, text):
                    matched_tables[name] = header, rows
            if len(matched_tables) == len(patterns):
                break
        return matched_tables

    return PageReader(
        ", ".join(f"`{name}` {_TABLE_TYPE}" for name in patterns), parse_page
    )


def headings(table: Column) -> Column:
    """Return a table's column names from its last header row, or an empty array if it has no header."""
    return F.coalesce(
        F.try_element_at(table["header"], F.lit(-1)), F.array().cast("array<string>")
    )


def column_position(column_names: Column, heading: str) -> Column:
    """Return the 0-based position of the first column with this heading, or -1 if there is none."""
    return (F.array_position(column_names, heading) - 1).cast("int")


def heading_positions(
    table: Column, target_headings: Sequence[str]
) -> dict[str, Column]:
    """Return the `column_position` of each target heading, keyed by the lowercased heading."""
    column_names = headings(table)
    return {
        heading.lower(): column_position(column_names, heading)
        for heading in target_headings
    }


def explode_table_rows(
    tables: DataFrame, table_col: str, positions: Mapping[str, Column]
) -> DataFrame:
    """Explode `table_col` into one row per data row, with the other columns, `row_pos`, `cells`, and the cell text
    for each `name: position` entry. Positions are computed once per table.
    """
    other_cols = [name for name in tables.columns if name != table_col]
    indexed = tables.withColumn("_positions", F.array(*positions.values()))
    rows = indexed.select(
        *other_cols,
        "_positions",
        F.posexplode(F.col(table_col)["rows"]).alias("row_pos", "cells"),
    )
    cell_exprs = {
        name: F.expr(f"get(cells, _positions[{index}])")
        for index, name in enumerate(positions)
    }
    return rows.withColumns(cell_exprs).drop("_positions")


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Return one row per non-blank data cell of every table: the page's other columns, `table_pos`, `row_pos`,
    `col_pos`, `outer_heading` (for tables with two or more header rows), `heading` and `cell_text`.
    """
    id_cols = [*(name for name in pages.columns if name != "html"), "table_pos"]
    table = F.col("table")
    tables = read_pages(pages, all_tables_reader()).select(
        "*", F.posexplode("tables").alias("table_pos", "table")
    )
    with_headings = tables.select(
        *id_cols,
        F.when(F.size(table["header"]) > 1, table["header"][0]).alias("outer"),
        headings(table).alias("inner"),
        table["rows"].alias("rows"),
    )
    rows = with_headings.select(
        *id_cols, "outer", "inner", F.posexplode("rows").alias("row_pos", "cells")
    )
    cells = rows.select(
        "*", F.posexplode("cells").alias("col_pos", "cell_text")
    ).dropna(subset="cell_text")
    return cells.select(
        *id_cols,
        "row_pos",
        "col_pos",
        F.get("outer", "col_pos").alias("outer_heading"),
        F.get("inner", "col_pos").alias("heading"),
        "cell_text",
    )
