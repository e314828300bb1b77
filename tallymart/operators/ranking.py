"""Top-k selection, row numbering and running totals without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tallymart.functions.money import zero_if_null
from tallymart.storage.tables import materialize

Ordering = Sequence[Column | str]


def top_k(df: DataFrame, by: str, k: int, tie_breakers: Ordering) -> DataFrame:
    """Return the `k` rows with the highest `by`, descending. Each task emits at most `k` rows."""
    return df.orderBy(desc(by), *tie_breakers).limit(k)


def bottom_k(df: DataFrame, by: str, k: int, tie_breakers: Ordering) -> DataFrame:
    """Return the `k` rows with the lowest `by`, ascending."""
    return df.orderBy(by, *tie_breakers).limit(k)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def with_running_totals(
    df: DataFrame, order_by: Ordering, measures: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each entry in `measures`.

    `order_by` must be unique per row and the summed values must not be null. Rows are
    range-partitioned and summed within each partition. Only the partition subtotals go through a
    single task, which computes each partition's starting offset. Range boundaries are sampled, so
    the partitioned data is materialized to keep them consistent across both passes and retries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = partitioned.groupBy("_range").agg(
        *[
            zero_if_null(F.sum(F.sum(value)).over(offset_window)).alias(
                f"_before_{name}"
            )
            for name, value in measures.items()
        ]
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (col(f"_before_{name}") + F.sum(value).over(running_window)).alias(name)
        for name, value in measures.items()
    ]
    return partitioned.join(offsets, "_range").select(*df.columns, *running_totals)


def with_surrogate_key(
    df: DataFrame, order_by: Ordering, key_col: str, start: int = 1
) -> DataFrame:
    """Add a gapless surrogate key that counts up from `start` in `order_by` order."""
    numbered = with_running_totals(df, order_by, {key_col: lit(1)})
    return numbered.withColumn(key_col, col(key_col) + (start - 1))
