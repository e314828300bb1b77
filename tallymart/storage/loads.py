"""Incrementally loaded Parquet tables with atomic, crash-safe commits.

Load n is written to the folder `load=n` and is committed once the marker `_loads/n.done` exists. An
interrupted load is invisible to readers and is moved aside on retry. A committed load is never
rewritten, so loads are idempotent. Load ids are assigned in ascending order by a single writer.

A marker records the table's schema, the active folders and the load's `origin`, a caller-supplied
string identifying its input. `_loads/latest` points to the last marker to avoid listing them.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import IntegralType, LongType, StructField, StructType

from tallymart.storage import files
from tallymart.storage.ranges import KeyRanges, range_index
from tallymart.storage.tables import cached, get_output_codec, write_folder

Schema = StructType | str
CombineFn = Callable[[DataFrame, DataFrame], DataFrame]
# Maps table-relative folders, oldest first, to their compaction level (number of times compacted).
Folders = dict[str, int]
RANGE_COLUMN = "key_range"


class LoadConflict(ValueError):
    """Raised when a load id was already committed with different input."""


def read_loaded_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a table written to `path` by batch loads or a stream."""
    marker = _read_marker(spark, path, _get_latest_load(spark, path))
    if not marker:
        raise FileNotFoundError(f"no load has finished in {path}")
    schema = StructType.fromJson(marker["schema"])
    if marker["key"]:
        return UpsertTable(spark, path, schema, marker["key"]).read()
    return AppendTable(spark, path, schema).read()


def _read_marker(spark: SparkSession, path: str, load_id: int | None) -> dict:
    text = (
        None
        if load_id is None
        else files.read_text(spark, f"{path}/_loads/{load_id}.done")
    )
    return json.loads(text or "{}")


def _get_latest_load(spark: SparkSession, path: str) -> int | None:
    """Return the id of the latest committed load, or None if there is none.

    The pointer is written before the marker, so it also records the previous load as a fallback.
    """
    try:
        previous_id, attempted_id = json.loads(
            files.read_text(spark, f"{path}/_loads/latest") or ""
        )
    except (ValueError, files.StoreError):
        return max(files.numbers_in(spark, f"{path}/_loads", ".done"), default=None)
    return (
        attempted_id
        if files.exists(spark, f"{path}/_loads/{attempted_id}.done")
        else previous_id
    )


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


class AppendTable:
    """An append-only table, optionally partitioned by a column or by key range.

    Once a partition has `max_loads` folders at the same compaction level, the next load compacts
    them into its own. Folders per partition and rewrites per row thus grow logarithmically.
    """

    key: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition: str | None = None,
        range_key: str | None = None,
        max_loads: int = 4,
    ):
        self.spark = spark
        self.path = path
        self.max_loads = max_loads
        self.partition = RANGE_COLUMN if range_key else partition
        self.range_key = range_key
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def latest(self) -> int | None:
        """Return the id of the latest committed load, or None if there is none."""
        return _get_latest_load(self.spark, self.path)

    def has(self, load_id: int, origin: str = "") -> bool:
        """Return whether the load is committed. Raise LoadConflict if its origin differs."""
        marker = _read_marker(self.spark, self.path, load_id)
        if marker and marker["origin"] != origin:
            raise LoadConflict(
                f"load {load_id} of {self.path} was made from other input; apply what is new under "
                f"a number above {self.latest()}, or build the table in a new folder"
            )
        return bool(marker)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding the load `before`."""
        return self._current(self._scan(self._in_use(before)))

    def read_ranges(self, ranges: KeyRanges, before: int | None = None) -> DataFrame:
        """Read rows whose `range_key` is covered by `ranges`, without listing other partitions."""
        folders = self._within(self._in_use(before), ranges.bounds)
        return self._current(self._scan(folders).where(ranges.cover(self.range_key)))

    def write(
        self, load_id: int, df: DataFrame, origin: str = "", arranged: bool = False
    ) -> None:
        """Append `df` as the given load, unless that load is already committed.

        Set `arranged` to skip the shuffle when `df` is already clustered by table partition.
        """
        if not self.has(load_id, origin):
            self._append(load_id, df, origin, arranged)

    def superseded(self) -> list[str]:
        """Return the folders of fully superseded loads, for a retention job to clean up."""
        load_ids = files.numbers_in(self.spark, f"{self.path}/_loads", ".done")
        active = {folder.partition("/")[0] for folder in self._in_use()}
        return [
            f"{self.path}/load={load_id}"
            for load_id in load_ids
            if f"load={load_id}" not in active
        ]

    def _append(
        self, load_id: int, df: DataFrame, origin: str, arranged: bool = False
    ) -> None:
        tiers: dict[tuple[str, int], Folders] = {}
        for folder, level in self._in_use().items():
            tiers.setdefault((_parse_partition(folder), level), {})[folder] = level
        full_tiers = [tier for tier in tiers.values() if len(tier) >= self.max_loads]
        to_compact = {
            folder: level for tier in full_tiers for folder, level in tier.items()
        }
        if to_compact:
            df = self._fold(self._current(self._scan(to_compact)), self._conform(df))
        self._commit(load_id, df, origin, to_compact, arranged and not to_compact)

    def _commit(
        self,
        load_id: int,
        df: DataFrame,
        origin: str,
        replaced: Folders,
        arranged: bool = False,
    ) -> None:
        previous_id = self.latest()
        if previous_id is not None and load_id < previous_id:
            raise ValueError(
                f"load {load_id} cannot follow load {previous_id} in {self.path}"
            )
        levels = {
            _parse_partition(folder): level + 1 for folder, level in replaced.items()
        }
        active = {
            name: level
            for name, level in self._in_use().items()
            if name not in replaced
        }
        for folder in self._write(f"load={load_id}", self._conform(df), arranged):
            active[folder] = levels.get(_parse_partition(folder), 0)
        marker = {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "origin": origin,
            "previous": previous_id,
            "in_use": active,
        }
        files.write_text(
            self.spark, f"{self.path}/_loads/latest", json.dumps([previous_id, load_id])
        )
        files.create_text(
            self.spark, f"{self.path}/_loads/{load_id}.done", json.dumps(marker)
        )

    def _write(self, folder: str, df: DataFrame, arranged: bool) -> list[str]:
        """Write a load's rows and return the output folders."""
        if not self.partition:
            write_folder(df, self.path, folder)
            return [folder]
        if self.range_key:
            df = df.withColumn(RANGE_COLUMN, range_index(self.range_key))
        if not arranged:
            df = df.hint("rebalance", self.partition)
        df = df.sortWithinPartitions(*filter(None, (self.partition, self.range_key)))
        codec = get_output_codec(self.spark)
        write_folder(
            df, self.path, folder, partitionBy=self.partition, compression=codec
        )
        names = files.list_names(
            self.spark, f"{self.path}/{folder}", f"{self.partition}=*"
        )
        return [f"{folder}/{name}" for name in names]

    def _in_use(self, before: int | None = None) -> Folders:
        load_id = self.latest()
        while None not in (load_id, before) and load_id >= before:
            load_id = _read_marker(self.spark, self.path, load_id)["previous"]
        return _read_marker(self.spark, self.path, load_id).get("in_use", {})

    def _within(self, folders: Folders, partitions: Iterable) -> Folders:
        names = {f"{self.partition}={value}" for value in partitions}
        return {
            folder: folders[folder]
            for folder in folders
            if _parse_partition(folder) in names
        }

    def _scan(self, folders: Folders) -> DataFrame:
        """Read the given folders, with each row's load id in the `load` column."""
        schema = StructType([*self.schema, StructField("load", LongType())])
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            [col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names)

    def _fold(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return existing.unionByName(incoming)


class PartitionOverwriteTable(AppendTable):
    """A table where each load overwrites the affected partitions, or all rows if unpartitioned.

    A row's partition value must not change.
    """

    def write(
        self, load_id: int, df: DataFrame, origin: str = "", arranged: bool = False
    ) -> None:
        """Overwrite the whole table with `df`, unless the load is already committed."""
        if not self.has(load_id, origin):
            self._commit(load_id, df, origin, self._in_use(), arranged)

    def merge(
        self, load_id: int, changes: DataFrame, combine: CombineFn, origin: str = ""
    ) -> None:
        """Rewrite the partitions affected by `changes` as `combine(existing, changes)`."""
        if not self.has(load_id, origin):
            with cached(changes):
                self._merge(load_id, changes, combine, origin)

    def replace_ranges(self, load_id: int, ranges: KeyRanges, df: DataFrame) -> None:
        """Replace the rows returned by `read_ranges(ranges)` with `df`."""
        if not self.has(load_id):
            folders = self._within(self._in_use(), ranges.bounds)
            unchanged = self._current(
                self._scan(folders).where(~ranges.cover(self.range_key))
            )
            self._commit(load_id, unchanged.unionByName(self._conform(df)), "", folders)

    def upsert(
        self, load_id: int, changes: DataFrame, key: str, origin: str = ""
    ) -> None:
        """Upsert `changes`, replacing existing rows with the same key."""

        def replace_by_key(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return existing.join(incoming, key, "left_anti").unionByName(incoming)

        self.merge(load_id, changes, replace_by_key, origin)

    def add(
        self, load_id: int, changes: DataFrame, sum_cols: list[str], origin: str = ""
    ) -> None:
        """Add `changes` to the existing totals, summing `sum_cols` grouped by all other columns."""
        group_cols = [name for name in self.schema.names if name not in sum_cols]

        def aggregate(df: DataFrame) -> DataFrame:
            return df.groupBy(group_cols).agg(
                *[F.sum(name).alias(name) for name in sum_cols]
            )

        self.merge(
            load_id,
            aggregate(changes),
            lambda old, new: aggregate(old.unionByName(new)),
            origin,
        )

    def _merge(
        self, load_id: int, changes: DataFrame, combine: CombineFn, origin: str
    ) -> None:
        folders = self._in_use()
        if self.partition:
            partition_col = (
                range_index(self.range_key) if self.range_key else col(self.partition)
            )
            folders = self._within(
                folders, changes.agg(collect_set(partition_col)).first()[0]
            )
        self._commit(
            load_id,
            combine(self._current(self._scan(folders)), changes),
            origin,
            folders,
        )


class UpsertTable(PartitionOverwriteTable):
    """A merge-on-read table for changes that are not confined to particular partitions.

    Each load stores only the keys it changes, and reads return each key's rows from the latest
    load that contains it. Tables with an integer key are partitioned by key range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: str,
        max_loads: int = 4,
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        range_key = key if isinstance(schema[key].dataType, IntegralType) else None
        super().__init__(spark, path, schema, range_key=range_key, max_loads=max_loads)
        self.key = key

    def _merge(
        self, load_id: int, changes: DataFrame, combine: CombineFn, origin: str
    ) -> None:
        folders = self._in_use()
        range_filter = lit(True)
        if self.range_key and folders:
            ranges = KeyRanges(changes, self.key)
            folders = self._within(folders, ranges.bounds)
            range_filter = ranges.cover(self.key)
        existing = (
            self._scan(folders).where(range_filter).join(changes, self.key, "left_semi")
        )
        self._append(load_id, combine(self._current(existing), changes), origin)

    def _current(self, df: DataFrame) -> DataFrame:
        is_latest = col("load") == F.max("load").over(Window.partitionBy(self.key))
        return (
            df.withColumn("_latest", is_latest)
            .where("_latest")
            .select(self.schema.names)
        )

    def _fold(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return existing.join(incoming, self.key, "left_anti").unionByName(incoming)
