"""Join and union helpers.

No broadcast hints are used: every table grows with the data, so Spark chooses based on measured size. Adaptive
query execution (AQE) handles skewed keys in shuffle joins.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.values import all_not_null

_SALTS_PER_PARTITION = 8


def join_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to aggregates grouped by the same keys. Null keys never match.

    A plain join would reuse the aggregate's partitioning, which prevents AQE skew join optimisation. Joining on
    a struct of the keys gives each side a shuffle that AQE can split. Neither side is broadcast, because Spark
    can severely underestimate the size of an aggregate.
    """
    keyed = (
        aggregates.filter(all_not_null(keys))
        .withColumn("_key", F.struct(*keys))
        .drop(*keys)
    )
    return rows.join(keyed.hint("merge"), F.struct(*keys) == F.col("_key"), how).drop(
        "_key"
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot_keys: Sequence, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on `key`, salting `hot_keys` to spread their rows across all partitions.

    Matching lookup rows are replicated per salt. AQE is not required, and `hot_keys` affects only the query plan.
    """
    if not hot_keys:
        return rows.join(lookup, key, how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(
        F.col(key).isin(list(hot_keys)), _SALTS_PER_PARTITION * num_partitions
    ).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def join_match_sides(
    x: DataFrame, y: DataFrame, shared_keys: Sequence[str], x_key: str, y_key: str
) -> DataFrame:
    """Inner join `x` and `y` on `shared_keys` and `x[x_key] == y[y_key]`. Null keys never match.

    Shared keys appear once; all other columns get the suffix `_x` or `_y`. Self-joins are supported.
    """

    def add_suffix(rows: DataFrame, key: str, suffix: str) -> DataFrame:
        suffixed_cols = [
            F.col(name).alias(name + suffix)
            for name in rows.columns
            if name not in shared_keys
        ]
        return rows.select(*shared_keys, F.col(key).alias("_key"), *suffixed_cols)

    return (
        add_suffix(x, x_key, "_x")
        .join(add_suffix(y, y_key, "_y"), [*shared_keys, "_key"])
        .drop("_key")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
