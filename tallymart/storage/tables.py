"""Write output and intermediate tables as Parquet."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallymart.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: list[tuple[SparkSession, str]] = []


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallymart-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long
    as the Python process.
    """
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder().name


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder and register it for cleanup."""
    app_id = spark.sparkContext.applicationId
    folder = f"{get_shared_folder(spark)}/tallymart-{app_id}/{uuid.uuid4().hex}"
    _scratch_folders.append((spark, folder))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this process created inside the block.

    DataFrames may still read from scratch folders, so write or show them inside the block.
    """
    initial_count = len(_scratch_folders)
    try:
        yield
    finally:
        while len(_scratch_folders) > initial_count:
            fs, folder = files.resolve_path(*_scratch_folders.pop())
            fs.delete(folder, True)


def get_output_codec(spark: SparkSession) -> str:
    """Return the compression codec for output tables: the session's if set, otherwise zstd."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def write_table(df: DataFrame, folder: str | None, name: str, **options) -> DataFrame:
    """Write `df` to `folder/name`, overwriting any existing table, and read it back.

    If `folder` is None, a new scratch folder is used. `options` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = write_folder(df, folder or new_scratch_folder(spark), name, **options)
    return spark.read.schema(df.schema).parquet(path)


def write_folder(df: DataFrame, folder: str, name: str, **options) -> str:
    """Write `df` to `folder/name` with the given Parquet writer options and return the path.

    An existing table stays in place until the new one is fully written. It is then moved to
    `folder/_replaced`, where a retention job may delete it.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}"
    write_id = uuid.uuid4().hex
    if not files.exists(spark, path):
        df.write.parquet(path, **options)
        return path
    staging_path = f"{folder}/_drafts/{write_id}"
    df.write.parquet(staging_path, **options)
    files.move(spark, path, f"{folder}/_replaced/{write_id}/{name}")
    files.move(spark, staging_path, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table, truncating its lineage in a way that survives executor loss.

    The written table also gives the planner accurate size statistics, so later joins broadcast it
    only when it really is small.
    """
    return write_table(df, None, "rows")


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist DataFrames for the duration of the block. Lost partitions are recomputed."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()
