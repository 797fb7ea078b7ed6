"""Read and write folders of CSV files that share a header and whose first column is an unnamed row index."""

import logging
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from touchline.sources.commits import get_published_folder, publish_on_success

logger = logging.getLogger(__name__)

# RFC 4180 quoting with LF line endings; whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable on read, so cap their size.
_MAX_RECORDS_PER_FILE = 1_000_000


def publish_csv(rows: DataFrame, path: str) -> str:
    """Publish the rows as CSV files, replacing the previous output at `path`, and return the data folder.

    The first column's header is blank and the rest are lowercased. Null, NaN and empty strings become empty fields.
    """
    header = ["", *(name.lower() for name in rows.columns[1:])]
    duplicates = sorted(name for name, count in Counter(header).items() if count > 1)
    if duplicates:
        raise ValueError(f"column names collide in lower case: {duplicates}")
    positional_df = rows.toDF(*(f"_{position}" for position in range(len(header))))
    csv_df = positional_df.select(
        *(_blank_as_null(F.col(name), dtype) for name, dtype in positional_df.dtypes)
    )
    writer = csv_df.toDF(*header).write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_MAX_RECORDS_PER_FILE
    )
    with publish_on_success(rows.sparkSession, path) as folder:
        writer.csv(folder)
    logger.info("the current CSV files are in %s", folder)
    return folder


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read CSV files whose leading columns match `schema`. Extra columns are read as strings.

    A mismatched header or malformed record fails the read instead of producing nulls.
    """
    expected = StructType.fromDDL(schema)
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    actual_columns = reader.csv(folder).columns
    if actual_columns[1 : len(expected)] != expected.names[1:]:
        raise ValueError(
            f"{folder} has the columns {actual_columns}, which don't start with {expected.names}"
        )
    extra_fields = [
        StructField(name, StringType()) for name in actual_columns[len(expected) :]
    ]
    index_field, *data_fields = expected
    file_schema = StructType(
        [StructField("", index_field.dataType), *data_fields, *extra_fields]
    )
    return (
        reader.schema(file_schema)
        .csv(folder, enforceSchema=False)
        .withColumnRenamed("", index_field.name)
    )


def read_published_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the latest output that `publish_csv` published at `path`."""
    return read_csv(spark, get_published_folder(spark, path), schema)


def _blank_as_null(value: Column, data_type: str) -> Column:
    if data_type in ("float", "double"):
        return F.when(~F.isnan(value), value)
    return F.when(value != "", value) if data_type == "string" else value
