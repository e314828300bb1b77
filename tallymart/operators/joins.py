"""Joins on potentially skewed keys."""

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    equal_null,
    isnull,
    lit,
    struct,
    when,
)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    how: str = "inner",
    condition: Column | None = None,
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Equi-join with an optional extra `condition`, splitting skewed keys on the left side.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come straight from
    a shuffle and the next step does not rely on the join's partitioning. An aggregation or another
    join on the same key, just before or after, silently disables the optimization. Adding a
    temporary join column derived from the key gives this join its own partitioning, so both
    requirements always hold. A side that is small enough is still broadcast.

    A partition is skewed if it is several times the median in compressed bytes. Identical rows
    compress so well that their skew is detected only with hundreds of partitions or more.

    Null keys never match, so those rows can go to any partition. For a left join, `spread_nulls_by`
    names a left-side column used to salt them, regardless of how many there are.
    """
    keys = [on] if isinstance(on, str) else on
    # Cast so that equal keys hash identically even when the two sides use different types.
    bucket = F.hash(*[col(key).try_cast(left.schema[key].dataType) for key in keys]) % 2
    right = right.withColumn("_lane", bucket)
    if spread_nulls_by:
        bucket = when(isnull(keys[0]), F.hash(spread_nulls_by)).otherwise(bucket)
    left = left.withColumn("_lane", bucket)
    if condition is None:
        return left.join(right, [*keys, "_lane"], how).drop("_lane")
    return _join_by_name(
        left, right, [*keys, "_lane"], operator.eq, how, condition
    ).drop("_lane")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Perform an inner, left or anti equi-join in which null keys match each other."""
    return _join_by_name(left, right, on, equal_null, how)


def with_lookup_arrays(
    df: DataFrame,
    partition_by: Sequence[str],
    num_partitions: int,
    lookups: Mapping[str, tuple[str, DataFrame]],
) -> DataFrame:
    """Add an array of matching rows per lookup, using one range shuffle on `partition_by`.

    `lookups` maps each output column name to a join key and a table that has that key and the
    `partition_by` columns. Matching on these columns is null-safe. Separate joins would shuffle
    `df` once per key; here the narrow lookup tables are co-partitioned with it instead.
    """
    combined = df.withColumn("_is_row", lit(True))
    for name, (key, lookup_df) in lookups.items():
        value_columns = [
            column for column in lookup_df.columns if column not in (*partition_by, key)
        ]
        entries = lookup_df.select(
            *partition_by, key, struct(*value_columns or [key]).alias(name)
        )
        combined = combined.unionByName(entries, allowMissingColumns=True)
    combined = combined.repartitionByRange(num_partitions, *partition_by)
    for name, (key, _) in lookups.items():
        matches = collect_list(name).over(Window.partitionBy(*partition_by, key))
        combined = combined.withColumn("_matches", matches).where(isnull(name))
        combined = combined.drop(name).withColumnRenamed("_matches", name)
    return combined.where("_is_row").select(*df.columns, *lookups)


def _join_by_name(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    equality_fn: Callable[[Column, Column], Column],
    how: str,
    *conditions: Column,
) -> DataFrame:
    """Join on identically named key columns, keeping only the left side's keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        equality_fn(col(key), col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, *conditions], how
    )
    return joined.drop(*right_aliases.values())
