"""Latest-row selection and as-of lookups by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.values import all_not_null


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the top `limit` rows per key, sorted by the `order` columns descending with nulls last.

    Spark applies this kind of rank filter both before and after the shuffle, so each input task shuffles at most
    `limit` rows for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order))
    return (
        rows.withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") <= limit)
        .drop("_rank")
    )


def lookup_as_of(
    queries: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    tiebreaker: str,
    limit: int,
) -> DataFrame:
    """Look up the last `limit` history rows strictly before the date, for each distinct key and date in `queries`.

    Returns the keys, the date and `latest`, an array of history rows, oldest first. Nulls never match. History
    is first reduced to `limit` rows per key and date, so window size is bounded by the number of dates even for
    hot keys, and query rows never fan out against their history.
    """
    lookup_keys = [*keys, date_col]
    has_keys = all_not_null(lookup_keys)
    entry = F.struct(*(name for name in history.columns if name not in keys))
    entries = get_latest_rows(
        history.filter(has_keys), lookup_keys, [tiebreaker], limit
    ).select(*lookup_keys, entry.alias("_entry"))
    timeline = entries.unionByName(
        queries.filter(has_keys).select(*lookup_keys).distinct(),
        allowMissingColumns=True,
    )

    is_entry = F.col("_entry").isNotNull()
    queries_first = Window.partitionBy(*keys).orderBy(
        date_col, is_entry, F.col("_entry")[tiebreaker]
    )
    lags = [
        F.expr(f"lag(_entry, {offset}) ignore nulls").over(queries_first)
        for offset in range(limit, 0, -1)
    ]
    result = timeline.withColumn("latest", F.array(*lags)).filter(~is_entry)
    return result.select(*lookup_keys, F.array_compact("latest").alias("latest"))
