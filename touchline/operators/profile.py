"""Data profiling with exact statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import union_by_name
from touchline.operators.numbering import with_row_number
from touchline.session import run_concurrently


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column: position, type, table shape, and missing (null or NaN) and distinct value counts.

    The table is scanned once. It is unpivoted into one value column per data type and partially aggregated before
    the shuffle, which produces much narrower rows than a distinct aggregate on every column.
    """
    names, types = zip(*rows.dtypes)
    value_cols = {
        data_type: f"_value_{index}"
        for index, data_type in enumerate(dict.fromkeys(types))
    }

    def build_cell_struct(position: int) -> Column:
        value = rows[position]
        if types[position] in ("float", "double"):
            value = F.when(~F.isnan(value), value)
        values = [
            (
                value if data_type == types[position] else F.lit(None).cast(data_type)
            ).alias(value_col)
            for data_type, value_col in value_cols.items()
        ]
        return F.struct(
            F.lit(position).alias("column_pos"),
            value.isNull().alias("missing"),
            *values,
        )

    value_counts = rows.select(
        F.inline(F.array(*map(build_cell_struct, range(len(names)))))
    )
    value_counts = value_counts.groupBy(*value_counts.columns).count()
    zero_counts = rows.sparkSession.range(len(names), numPartitions=1).select(
        F.col("id").cast("int").alias("column_pos"),
        F.lit(True).alias("missing"),
        F.lit(0).alias("count"),
    )
    totals = (
        union_by_name([value_counts, zero_counts])
        .groupBy("column_pos")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("missing"), F.col("count"))).alias("missing_values"),
            F.count_if(~F.col("missing")).alias("distinct_values"),
        )
    )
    return totals.select(
        F.lit(list(names))[F.col("column_pos")].alias("column_name"),
        "column_pos",
        F.lit(list(types))[F.col("column_pos")].alias("data_type"),
        "row_count",
        F.lit(len(names)).alias("column_count"),
        "missing_values",
        "distinct_values",
    )


def ranked_value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `row_count` and one-based `count_rank` per `column_name` and non-null `label`, breaking ties by label."""

    def rank_values(column: str) -> DataFrame:
        counts = (
            rows.groupBy(F.col(column).alias("label"))
            .agg(F.count("*").alias("row_count"))
            .dropna()
        )
        ranked = with_row_number(
            counts, [F.desc("row_count"), "label"], "count_rank", start=1
        )
        return ranked.select(
            F.lit(column).alias("column_name"),
            F.col("label").cast("string"),
            "row_count",
            "count_rank",
        )

    return union_by_name(run_concurrently(rows.sparkSession, rank_values, columns))
