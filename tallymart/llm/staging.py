"""Stage intermediate tables in shared storage and clean them up when no longer needed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallymart.storage.tables import new_scratch_folder, scratch_scope

COMPRESSION = "zstd"
# Tuning for eagerly executed steps. These settings do not affect results.
STEP_SETTINGS = {
    # Delete shuffle files as soon as the query's output has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use the on-disk order of sorted runs to avoid re-sorting them during merges.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "parquet.compression.codec.zstd.level": "1",
}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `STEP_SETTINGS`, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in STEP_SETTINGS}
    for key, value in STEP_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stage(
    df: DataFrame, partition_by: str | None = None, path: str | None = None
) -> DataFrame:
    """Materialize `df` as Parquet and read it back, so the data survives executor loss."""
    spark = df.sparkSession
    path = path or new_scratch_folder(spark)
    df.write.parquet(path, partitionBy=partition_by, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def staged(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to run eagerly and keep only its result on disk."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_folder(df.sparkSession)
        with step_settings(df.sparkSession), scratch_scope():
            return stage(step(df, *args, **kwargs), path=path)

    return wrapper
