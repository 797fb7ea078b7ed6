"""Parse CSV files with differing headers into records and fields using Spark expressions.

Spark's CSV reader applies one schema by position to a whole folder. Here each file is loaded as one row with its
content in `csv_text`, so it can be parsed against its own header. Fields may be quoted, with embedded quotes
doubled; a backslash is not an escape character.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.layout import repartition_if_small, get_task_count
from touchline.sources.commits import CommitLog, get_published_folder

MAX_UNSHARED_FILE_BYTES = 8 << 20

_RECORDS_PER_RUN = 1_000
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}")?+{_UNQUOTED}'
_LINE_END = r"(?:\r?\n|\z)"
# A line without quotes is matched as a whole record; any other line is matched field by field.
_RECORD = rf'([^"\r\n]*+(?={_LINE_END})|{_FIELD}(?:,{_FIELD})*+){_LINE_END}'
_FIELD_PARTS = rf'(?:"({_INSIDE_QUOTES})")?+([^,]*+),'


def read_csv_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `*.csv` file under a folder as a row of `file_id` (a hash of the path), `file_name` and `csv_text`.

    If the folder has a commit log, only the currently published files are read.
    """
    if CommitLog(spark, folder).latest():
        folder = get_published_folder(spark, folder)
    files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    path = F.col("_metadata.file_path")
    return files.select(
        F.xxhash64(path).alias("file_id"),
        path.alias("file_name"),
        F.col("value").alias("csv_text"),
    )


def parse_csv_records(
    files: DataFrame, header_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return one row per data record: `file_id`, `file_name`, `record_no` (1-based), `record` and `fields`.

    A file without records yields one row in which the last three are null. The `header_exprs` columns are
    computed once per file, from the lowercased names in `header`. A leading byte order mark and empty lines are
    ignored. Each file is parsed in a single task; only the records of oversized files are repartitioned across tasks.
    """
    oversized = F.zeroifnull(F.octet_length("csv_text")) > MAX_UNSHARED_FILE_BYTES
    records = _split_records(
        repartition_if_small(files, "file_id").filter(~oversized), header_exprs
    )
    if not files.filter(oversized).isEmpty():
        chunk = F.expr(f"record_no div {_RECORDS_PER_RUN}")
        chunked = _split_records(files.filter(oversized), header_exprs).repartition(
            get_task_count(files), "file_id", chunk
        )
        records = records.unionByName(chunked)
    return records.withColumns(
        {"record_no": F.col("record_no") + 1, "fields": _split_fields(F.col("record"))}
    )


def _split_records(files: DataFrame, header_exprs: Mapping[str, Column]) -> DataFrame:
    text = F.col("csv_text")
    text = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    data_lines = F.posexplode_outer(F.slice("lines", 2, F.array_size("lines"))).alias(
        "record_no", "record"
    )
    return (
        files.withColumn(
            "lines", F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD), 1), "")
        )
        .withColumn("header", _split_fields(F.lower(F.get("lines", 0))))
        .withColumns(dict(header_exprs))
        .select("file_id", "file_name", *header_exprs, data_lines)
    )


def _split_fields(record: Column) -> Column:
    """Split a record into fields, removing quoting and preserving whitespace."""
    terminated = F.concat(record, F.lit(","))
    quoted, unquoted = (
        F.regexp_extract_all(terminated, F.lit(_FIELD_PARTS), group) for group in (1, 2)
    )
    fields = F.zip_with(
        quoted,
        unquoted,
        lambda inner, rest: F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest),
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))
