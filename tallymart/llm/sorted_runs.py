"""LSM-style sorted runs, added one batch at a time, for indexes that are merged and scanned."""

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, zeroifnull

from tallymart.llm.staging import COMPRESSION
from tallymart.session import get_shuffle_partitions
from tallymart.storage import files


class SortedRuns:
    """A set of sorted runs, each with one row per `key` and its occurrence count `n`.

    All runs are Parquet tables with identical bucketing and sort order on `key`, so Spark can merge
    them bucket by bucket without a shuffle. A manifest written after each batch lists the active
    runs. An interrupted batch leaves no manifest and can be retried. Runs are never modified or
    deleted; `superseded` lists those that a retention job may remove.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, buckets: int | None = None
    ):
        self.spark, self.columns = spark, schema
        fs, path = files.resolve_path(spark, folder)
        self.folder = fs.makeQualified(path).toString()
        self.batches = max(
            files.numbers_in(spark, f"{self.folder}/manifests", ".json"), default=0
        )
        manifest = json.loads(
            files.read_text(spark, self._manifest(self.batches)) or "{}"
        )
        self.buckets: int = (
            manifest.get("buckets") or buckets or get_shuffle_partitions(spark)
        )
        # Maps each run name to its batch count, oldest run first.
        self.sizes: dict[str, int] = manifest.get("runs", {})

    def expect(self, batch_id: int) -> None:
        """Raise unless `batch_id` is next in sequence, so no batch is double-counted or skipped."""
        if batch_id != self.batches:
            raise ValueError(
                f"{self.folder} expects batch {self.batches}, not {batch_id}"
            )

    def write(self, df: DataFrame) -> str:
        """Write `df` as a new sorted run and return its name. It is inactive until committed."""
        return self._save(df.repartition(self.buckets, "key"))

    def read(self, run: str) -> DataFrame:
        """Read a run as a bucketed table, hinted to use a sort-merge join with other runs."""
        location = f"{self.folder}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        table = f"reading_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table} ({self.columns}) USING parquet "
            f"CLUSTERED BY (key) SORTED BY (key) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self.spark.table(table).hint("merge")
        finally:
            self._forget(table)

    def commit(self, run: str, compaction_policy: Callable[[int], int]) -> None:
        """Commit the next batch's run, compacting the newest runs as the policy requires.

        `compaction_policy(n)` returns how many batches the newest run holds after `n` batches.
        """
        num_batches = self.batches + 1
        sizes = dict(self.sizes)
        runs_to_merge = {run: 1}
        while sum(runs_to_merge.values()) < compaction_policy(num_batches):
            runs_to_merge.update([sizes.popitem()])
        if len(runs_to_merge) > 1:
            run = self._save(reduce(_merge, map(self.read, runs_to_merge)))
        sizes[run] = sum(runs_to_merge.values())
        manifest = json.dumps({"buckets": self.buckets, "runs": sizes})
        files.create_text(self.spark, self._manifest(num_batches), manifest)
        self.batches, self.sizes = num_batches, sizes

    def merged(self) -> DataFrame:
        """Merge all active runs into one DataFrame, summing the counts for each key."""
        if not self.sizes:
            return self.spark.createDataFrame([], self.columns).limit(0)
        return reduce(_merge, map(self.read, reversed(self.sizes)))

    def superseded(self) -> list[str]:
        """Return the paths of runs that were compacted into others or never committed."""
        all_runs = files.list_names(self.spark, self.folder, "run_*")
        return [f"{self.folder}/{run}" for run in all_runs if run not in self.sizes]

    def _save(self, df: DataFrame) -> str:
        run = f"run_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(self.buckets, "key").sortBy("key")
        writer.saveAsTable(
            run, "parquet", path=f"{self.folder}/{run}", compression=COMPRESSION
        )
        self._forget(run)
        return run

    def _forget(self, table: str) -> None:
        """Drop a run's catalog entry, where Spark stores bucketing metadata, but keep its files."""
        self.spark.sql(f"DROP TABLE {table}")

    def _manifest(self, num_batches: int) -> str:
        return f"{self.folder}/manifests/{num_batches}.json"


def _merge(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Merge two runs, summing counts by key and preferring the older run for all other columns.

    A union followed by an aggregation would be incorrect: on bucketed files, Spark 4.1 plans it
    without a shuffle but keeps each side's buckets separate, so matching keys are not summed.
    """
    count = zeroifnull(newer["n"]) + zeroifnull(older["n"])
    value_names = [name for name in older.columns if name not in ("key", "n")]
    value_cols = [
        coalesce(older[name], newer[name]).alias(name) for name in value_names
    ]
    return newer.join(older, "key", "full").select("key", count.alias("n"), *value_cols)
