"""Ordinal encoding: map each value to its index among the sorted distinct values of its column."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.values import UNKNOWN
from touchline.operators.numbering import with_row_number
from touchline.session import run_concurrently


@dataclass(frozen=True)
class CategoryCodes:
    """An ordinal encoder with one `(label, code)` lookup table per column.

    Lookup tables can grow with the data, so they are kept as DataFrames. Storing each separately lets Spark
    broadcast the small ones and shuffle the large ones.
    """

    dictionaries: Mapping[str, DataFrame]

    @classmethod
    def learn(cls, rows: DataFrame, columns: Sequence[str]) -> "CategoryCodes":
        """Assign zero-based codes to each column's distinct non-null values. Strings sort by code point."""

        def build_lookup(column: str) -> DataFrame:
            labels = rows.select(F.col(column).alias("label")).dropna().distinct()
            return with_row_number(labels, ["label"], "code").withColumn(
                "code", F.col("code").cast("int")
            )

        return cls(
            dict(
                zip(columns, run_concurrently(rows.sparkSession, build_lookup, columns))
            )
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: Sequence[str]
    ) -> "CategoryCodes":
        """Load the lookup tables written by `save`."""
        return cls(
            {column: spark.read.parquet(f"{path}/{column}") for column in columns}
        )

    def save(self, path: str) -> None:
        """Write each lookup table as Parquet to a new subdirectory of `path`."""
        for column, lookup in self.dictionaries.items():
            lookup.write.parquet(f"{path}/{column}")

    def encode(self, rows: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Add an encoded column for each `column: output_col` entry. Null and unseen values are encoded as -1."""
        for column, output_col in output_cols.items():
            lookup = self.dictionaries[column].toDF("_label", output_col)
            rows = rows.join(lookup, F.col(column) == F.col("_label"), "left").drop(
                "_label"
            )
        return rows.fillna(UNKNOWN, list(output_cols.values()))
