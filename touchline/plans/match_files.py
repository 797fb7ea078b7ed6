"""Load match CSVs from external crawls and export the match log as CSV."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.cells import DECIMAL, INTEGER, parse_field, matches_fully
from touchline.operators.layout import repartition_if_small
from touchline.sources.catalog import MATCH_SCHEMA, MATCH_TYPES
from touchline.sources.csv_folder import publish_csv, read_published_csv
from touchline.sources.csv_text import parse_csv_records, read_csv_texts
from touchline.sources.scratch import cached
from touchline.sources.tables import overwrite_table

FIELD_TYPES = {"src_index": "bigint", **MATCH_TYPES}
CSV_SCHEMA = f"src_index bigint, {MATCH_SCHEMA}"
LOADED_SCHEMA = f"file_id bigint, file_name string, record_no int, {CSV_SCHEMA}"
QUARANTINE_SCHEMA = (
    "file_id bigint, file_name string, record_no int, record string, reason string"
)

# Ordered from narrowest to widest. A column is inferred as the widest type among its values.
_INFERRED_TYPES = ["empty", "integer", "decimal", "text"]


@dataclass(frozen=True)
class LoadResult:
    """The stored tables of valid and quarantined records."""

    matches: DataFrame
    quarantine: DataFrame


def export_log(log: DataFrame, path: str) -> str:
    """Publish the log as CSV, overwriting previous output, and return the directory containing the files."""
    return publish_csv(repartition_if_small(log, "row_id").select(*FIELD_TYPES), path)


def read_exported_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest CSV published by `export_log`."""
    return read_published_csv(spark, path, CSV_SCHEMA)


def load_files(
    spark: SparkSession, files: DataFrame | str, output_dir: str
) -> LoadResult:
    """Load match CSVs from a DataFrame of files or a directory into `<output_dir>/matches`.

    Invalid records are written to `<output_dir>/quarantine` with their source file, record number, raw text and reason.
    """
    if isinstance(files, str):
        files = read_csv_texts(spark, files)
    with cached(validate_records(files)) as records:
        matches = overwrite_table(
            filter_valid_records(records), f"{output_dir}/matches"
        )
        return LoadResult(
            matches,
            overwrite_table(
                filter_invalid_records(records), f"{output_dir}/quarantine"
            ),
        )


def validate_records(files: DataFrame) -> DataFrame:
    """Parse each record into typed columns using its own file's header, and validate it.

    Invalid records keep their raw text in `record` and have a `reason`. A file with no records produces one row with
    a null `record_no`.
    """
    # The first column is the row index regardless of its name; the rest are resolved by name in the remaining header.
    column_count = F.array_size("header")
    column_names = F.slice("header", 2, column_count)
    positions = F.transform(
        F.lit(list(MATCH_TYPES)),
        lambda name: F.nullifzero(F.array_position(column_names, name)),
    )
    records = parse_csv_records(
        files,
        {
            "width": column_count,
            "positions": F.array_prepend(positions.cast("array<int>"), 0),
        },
    )
    records = records.withColumn(
        "texts",
        F.transform("positions", lambda pos: F.nullif(F.get("fields", pos), F.lit(""))),
    )

    parsed_columns = {}
    errors = [F.when(F.array_size("fields") != F.col("width"), "field_count")]
    for index, (name, data_type) in enumerate(FIELD_TYPES.items()):
        raw_value = F.expr(f"get(texts, {index})")
        parsed_columns[name] = parse_field(raw_value, data_type)
        if data_type != "string":
            errors.append(
                F.when(F.isnotnull(raw_value) & F.isnull(name), f"bad_{name}")
            )
    validated = records.withColumns(parsed_columns).withColumn(
        "reason", F.coalesce(*errors)
    )
    invalid_record = F.when(F.isnotnull("reason"), F.col("record")).alias("record")
    return validated.select(
        "file_id", "file_name", "record_no", invalid_record, "reason", *FIELD_TYPES
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation, with their source file and record number."""
    return records.filter(F.isnotnull("record_no") & F.isnull("reason")).drop(
        "record", "reason"
    )


def filter_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that failed validation, in the quarantine schema."""
    return records.filter(F.isnotnull("reason")).select(
        "file_id", "file_name", "record_no", "record", "reason"
    )


def receipts(records: DataFrame) -> DataFrame:
    """Count valid and invalid records per file."""
    return records.groupBy("file_id", "file_name").agg(
        (F.count("record_no") - F.count("reason")).alias("good_records"),
        F.count("reason").alias("bad_records"),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer column types per file, and return the file count and first file id for each column name and type.

    Records whose field count differs from their header's are ignored.
    """
    records = parse_csv_records(files, {"header": F.col("header")})
    valid_fields = F.when(
        F.array_size("fields") == F.array_size("header"), F.col("fields")
    )
    cells = records.select("file_id", "header", valid_fields.alias("fields"))
    # With an inner explode, Catalyst would infer a filter that re-splits every file several times.
    cells = cells.select(
        "file_id", "fields", F.posexplode_outer("header").alias("pos", "column_name")
    )

    field = F.get("fields", "pos")
    type_rank = (
        F.when(matches_fully(field, INTEGER), 1)
        .when(matches_fully(field, DECIMAL), 2)
        .when(field != "", 3)
        .otherwise(0)
    )
    column_types = (
        cells.filter(F.col("column_name") != "")
        .groupBy("file_id", "pos", "column_name")
        .agg(F.lit(_INFERRED_TYPES)[F.max(type_rank)].alias("inferred_type"))
    )
    return column_types.groupBy("column_name", "inferred_type").agg(
        F.count_distinct("file_id").alias("file_count"),
        F.min("file_id").alias("first_file_id"),
    )
