"""Parquet tables in which every change is a single atomic commit."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.session import run_concurrently
from touchline.sources.commits import DEFAULT_PARTITION, CommitLog, new_data_folder
from touchline.sources.folders import Folder

_PARTITION_COLUMN = "part"


class Table:
    """A table stored in a folder, with optional partitions that can be read and overwritten independently.

    `partition` is a non-null, low-cardinality integer expression, such as a season, quarter or bucket.
    With a declared `schema`, a table that was never written reads as empty.

    An append with a micro-batch's `batch_id` is skipped if that batch is already committed. This gives the
    streaming jobs exactly-once semantics when a batch is replayed after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if schema else None
        self._partition = partition
        self._commits = CommitLog(spark, path)

    def partitions(self) -> set[int]:
        """Return the committed partitions, including empty ones."""
        return {int(part) for part in self._state()["folders"]}

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of the given rows."""
        return [row[0] for row in rows.select(self._partition).distinct().collect()]

    def read(
        self, partitions: Collection[int] | None = None, max_appends: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions` or to the latest `max_appends` appends."""
        state = self._state()
        schema = (
            StructType.fromJson(state["schema"]) if state["schema"] else self._schema
        )
        if schema is None:
            raise FileNotFoundError(f"no table is stored at {self._path}")
        partition_keys = (
            state["folders"] if partitions is None else map(str, partitions)
        )
        folders = [
            folder
            for part in partition_keys
            for folder in state["folders"].get(part, [])[:max_appends]
        ]
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{folder}" for folder in folders)
        )

    def replace(
        self, rows: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, in which case all rows must belong to them."""
        state = self._state()
        retained_folders = (
            {}
            if partitions is None
            else state["folders"] | {str(part): [] for part in partitions}
        )
        self._commit(rows, state | {"folders": retained_folders}, None)

    def append(
        self, rows: DataFrame, batch_id: int | None = None, num_compacted: int = 0
    ) -> None:
        """Append the rows, replacing the latest `num_compacted` appends, which the caller has compacted into `rows`."""
        state = self._state()
        retained_folders = {
            part: folders[num_compacted:] for part, folders in state["folders"].items()
        }
        self._commit(rows, state | {"folders": retained_folders}, batch_id)

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        max_broadcast_rows: int = 50_000,
    ) -> None:
        """Upsert the changes, using `combine` to merge them with existing rows. Only affected partitions are rewritten.

        For up to `max_broadcast_rows` changes, the keys are broadcast and unmatched rows are copied without a shuffle.
        Above that, all rows are shuffled once through `combine`, which must preserve the rows of unchanged keys.
        """
        if not (partitions := self.partitions_of(changes)):
            return
        existing = self.read(partitions)
        if changes.count() > max_broadcast_rows:
            merged = combine(existing.unionByName(changes))
        else:
            changed_keys = changes.select(*keys).distinct().hint("broadcast")
            rows_to_merge = existing.join(
                changed_keys, list(keys), "left_semi"
            ).unionByName(changes)
            merged = existing.join(changed_keys, list(keys), "left_anti").unionByName(
                combine(rows_to_merge)
            )
        self.replace(merged, partitions)

    def _state(self) -> dict:
        return self._commits.latest() or {"schema": None, "batch_id": -1, "folders": {}}

    def _commit(self, rows: DataFrame, state: dict, batch_id: int | None) -> None:
        if batch_id is not None:
            if batch_id == state["batch_id"]:
                return
            if batch_id < state["batch_id"]:
                raise ValueError(
                    f"{self._path} is past batch {batch_id}; was the stream's checkpoint lost?"
                )
            state["batch_id"] = batch_id
        if self._schema:
            rows = rows.to(self._schema)
        for part, folder in self._write(rows).items():
            state["folders"].setdefault(part, []).insert(0, folder)
        self._commits.add(state | {"schema": rows.schema.jsonValue()})

    def _write(self, rows: DataFrame) -> dict[str, str]:
        folder = new_data_folder()
        path = f"{self._path}/{folder}"
        if self._partition is None:
            rows.write.parquet(path)
            return {DEFAULT_PARTITION: folder}
        rows.withColumn(_PARTITION_COLUMN, self._partition).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        partition_dirs = [
            name
            for name in Folder(self._spark, path).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {name.partition("=")[2]: f"{folder}/{name}" for name in partition_dirs}


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with the rows and read it back."""
    table = Table(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def overwrite_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Run `overwrite_table` concurrently for each `name: rows` entry, writing to `<folder>/<name>`."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(
                spark,
                lambda name: overwrite_table(tables[name], f"{folder}/{name}"),
                tables,
            ),
        )
    )
