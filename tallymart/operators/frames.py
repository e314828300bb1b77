"""Helpers to union, replicate and repartition rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence, spark_partition_id

from tallymart.session import get_shuffle_partitions

# A hash table or sort of this many narrow rows takes about 100 MB.
ROWS_PER_TASK = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_label_frame(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a DataFrame of fixed report labels, so that labels without data still get a row."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(names))).alias(column)
    )


def merge_bucket(num_buckets: int = 256) -> Column:
    """Bucket rows by partition id, so sketches can be merged per bucket before the final merge."""
    return spark_partition_id() % num_buckets


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count needed to stay within `ROWS_PER_TASK` rows per partition.

    Uses at least one partition per core unless the input is small.
    """
    min_partitions = min(
        spark.sparkContext.defaultParallelism, 100 * rows // ROWS_PER_TASK
    )
    return max(rows // ROWS_PER_TASK + 1, min_partitions)


def repartition_for_rows(rows: DataFrame, expected_rows: int, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys`, sized for a downstream step that processes `expected_rows`.

    Spark sizes partitions by compressed bytes, so a high-cardinality aggregation builds hash
    tables many times that size. These partitions are sized by row count and are not coalesced.
    """
    return rows.repartition(
        estimate_num_partitions(rows.sparkSession, expected_rows), *keys
    )


def repeat_rows(
    rows: DataFrame, num_copies: Column, number: str = "copy", chunk_size: int = 100_000
) -> DataFrame:
    """Repeat each row `num_copies` times, numbering its copies from 1 in the column `number`.

    Rows are first split into chunks of copies, and the chunks are shuffled, so a row with a huge
    count is neither held in one array nor exploded by one task.
    """
    chunk_starts = sequence(lit(1), num_copies.cast("long"), lit(chunk_size))
    chunks = rows.where(num_copies > 0).withColumn("_first", explode(chunk_starts))
    chunk_end = least(col("_first") + (chunk_size - 1), num_copies)
    return (
        chunks.repartition(get_shuffle_partitions(rows.sparkSession))
        .withColumn(number, explode(sequence("_first", chunk_end)))
        .drop("_first")
    )
