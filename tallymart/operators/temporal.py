"""Temporal joins and window operators for version histories keyed by ID and ordered by time."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    to_date,
    when,
)

from tallymart.operators.joins import skew_join
from tallymart.operators.ranking import with_surrogate_key
from tallymart.storage.tables import materialize

VERSIONS_PER_SLICE = 128
CUTS_PER_GRID = 128
# Limits the broadcast slice boundaries to about 60 MB.
MAX_BROADCAST_CUTS = 1_000_000


def join_effective_versions(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
    include_end: bool = True,
    versions_per_slice: int = VERSIONS_PER_SLICE,
) -> DataFrame:
    """Left-join each event to every version of its key that is effective at `time_col`.

    A version with a null start never matches and one with a null end never expires. Overlapping
    versions produce one row per match. The inputs must share no column names other than `key`.

    A plain join would compare each event with its key's entire history. To avoid this, long
    histories are split into time slices of about `versions_per_slice` versions, and each event is
    compared only with versions that overlap its slice. Most histories fit in a single slice.
    """
    versions = versions.where(col(start_col) <= coalesce(end_col, start_col))
    boundary_levels = build_slice_boundaries(
        versions, key, start_col, versions_per_slice
    )
    not_expired = (
        col(time_col) <= col(end_col) if include_end else col(time_col) < col(end_col)
    )
    is_effective = (col(time_col) >= col(start_col)) & (isnull(end_col) | not_expired)
    if not boundary_levels:
        return skew_join(events, versions, key, "left", is_effective)
    events = _with_slice_index(events, boundary_levels, key, time_col, "_slice")
    versions = explode_into_slices(
        versions, boundary_levels, key, start_col, end_col
    ).drop("_first_slice")
    return skew_join(events, versions, [key, "_slice"], "left", is_effective).drop(
        "_slice"
    )


def intersect_periods(
    periods: DataFrame,
    history: DataFrame,
    key: str,
    versions_per_slice: int = VERSIONS_PER_SLICE,
) -> DataFrame:
    """Return one row per intersection between `periods` and `history` for the same key.

    The inputs and the result use half-open intervals [valid_from, valid_to), where a null valid_to
    means open-ended. Long histories are sliced as in `join_effective_versions`.
    """
    boundary_levels = build_slice_boundaries(
        history, key, "valid_from", versions_per_slice
    )
    history = history.withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
    start = greatest("valid_from", "_from")
    end = least("valid_to", "_to")
    join_keys = [key]
    join_condition = isnull(end) | (start < end)
    if boundary_levels:
        periods = explode_into_slices(
            periods, boundary_levels, key, "valid_from", "valid_to"
        )
        history = explode_into_slices(history, boundary_levels, key, "_from", "_to")
        history = history.withColumnRenamed("_first_slice", "_from_slice")
        join_keys.append("_slice")
        join_condition &= col("_slice") == greatest("_first_slice", "_from_slice")
    return (
        skew_join(periods, history, join_keys, "inner", join_condition)
        .withColumns({"valid_from": start, "valid_to": end})
        .drop("_from", "_to", "_slice", "_first_slice", "_from_slice")
    )


def merge_adjacent_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent periods that have the same keys and attribute values.

    A key's periods must not overlap. Each period emits +1 at its start and -1 at its end. Matching
    starts and ends cancel out, leaving only the boundaries of the merged periods.
    """
    value_cols = [
        name
        for name in periods.columns
        if name not in (*keys, "valid_from", "valid_to")
    ]
    endpoints = [
        struct(col(name).alias("valid_from"), lit(delta).alias("_step"))
        for name, delta in (("valid_from", 1), ("valid_to", -1))
    ]
    change_points = materialize(
        periods.select(
            struct(*keys).alias("_key"), *value_cols, inline(array(*endpoints))
        )
        .groupBy("_key", "valid_from", *value_cols)
        .agg(F.sum("_step").alias("_step"))
        .where(isnotnull("valid_from") & (col("_step") != 0))
        .groupBy("_key", "valid_from")
        .agg(F.max(when(col("_step") > 0, struct(*value_cols))).alias("_opened"))
    )
    merged = with_next_timestamp(change_points, "_key", "valid_from", "valid_to").where(
        isnotnull("_opened")
    )
    return merged.select("_key.*", "valid_from", "valid_to", "_opened.*")


def build_slice_boundaries(
    versions: DataFrame, key: str, start_col: str, versions_per_slice: int
) -> list[DataFrame]:
    """Build slice boundaries for long histories, one every `versions_per_slice` distinct starts.

    The boundaries form a search tree, returned as one DataFrame per level from the root down, so
    no row holds more than `CUTS_PER_GRID` of them. Most histories need one level, and short ones
    need none. Levels are broadcast to avoid shuffling the events if the boundary count allows it.
    """
    long_histories = (
        versions.groupBy(key).count().where(col("count") > versions_per_slice)
    )
    max_versions, total_versions = long_histories.agg(
        F.max("count"), F.sum("count")
    ).first()
    if not max_versions:
        return []
    starts = skew_join(
        versions.select(key, start_col), long_histories, key, "left_semi"
    ).distinct()
    numbered = with_surrogate_key(starts, [key, start_col], "_number")
    key_offsets = numbered.groupBy(key).agg(F.min("_number").alias("_first"))
    position = col("_number") - col("_first")
    boundaries = materialize(
        skew_join(numbered, key_offsets, key).where(position % versions_per_slice == 0)
    )
    levels, stride = [], versions_per_slice
    while stride < max_versions:
        parent_stride = stride * CUTS_PER_GRID
        level = (
            boundaries.where((position % stride == 0) & (position % parent_stride != 0))
            .groupBy(key, floor(position / parent_stride).alias("_parent"))
            .agg(sort_array(collect_list(start_col)).alias("_cuts"))
        )
        levels.insert(
            0,
            (
                broadcast(level)
                if total_versions <= MAX_BROADCAST_CUTS * versions_per_slice
                else level
            ),
        )
        stride = parent_stride
    return levels


def explode_into_slices(
    df: DataFrame,
    boundary_levels: list[DataFrame],
    key: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Explode each period into one row per `_slice` it overlaps, starting at `_first_slice`."""
    df = _with_slice_index(df, boundary_levels, key, start_col, "_first_slice")
    df = _with_slice_index(df, boundary_levels, key, end_col, "_slice")
    return df.withColumn("_slice", explode(sequence("_first_slice", "_slice")))


def _with_slice_index(
    df: DataFrame,
    boundary_levels: list[DataFrame],
    key: str,
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the slice index: the number of the key's boundaries before `time_col`. Nulls sort last."""
    position = array_position(
        sort_array(array_append("_cuts", col(time_col))), col(time_col)
    )
    child_index = coalesce(position - 1, array_size("_cuts"), lit(0))
    df = df.withColumn("_parent", lit(0).cast("long"))
    for level in boundary_levels:
        df = skew_join(df, level, [key, "_parent"], "left")
        df = df.withColumn(
            "_parent", col("_parent") * CUTS_PER_GRID + child_index
        ).drop("_cuts")
    return df.withColumnRenamed("_parent", output_col)


def asof_join(
    events: DataFrame, versions: DataFrame, key: str, time_col: str, start_col: str
) -> DataFrame:
    """Left-join each event to the latest version of its key that starts at or before `time_col`.

    Start times must be unique per key. Versions with a null start never match.
    """
    periods = with_next_timestamp(
        versions.where(isnotnull(start_col)), key, start_col, "_until"
    )
    periods = materialize(periods)
    return join_effective_versions(
        events, periods, key, time_col, start_col, "_until", include_end=False
    ).drop("_until")


def with_preceding_max(
    df: DataFrame, key: str, time_col: str, values: Mapping[str, Column]
) -> DataFrame:
    """Add the maximum of each entry in `values` over the preceding rows with the same key.

    `time_col` must be non-null and unique per key.
    """
    return _with_running_aggregate(df, key, time_col, values, F.max, greatest, asc)


def with_next_timestamp(
    df: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Add the key's next timestamp, or null if none. `time_col` must be non-null and unique per key."""
    return _with_running_aggregate(
        df, key, time_col, {output_col: col(time_col)}, F.min, least, desc
    )


def _with_running_aggregate(
    df: DataFrame,
    key: str,
    time_col: str,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[..., Column],
    sort_order: Callable[[str], Column],
) -> DataFrame:
    """Aggregate preceding rows in two stages so no window partition holds a key's full history.

    One window runs within each key and day, and the other runs over the key's daily aggregates.
    """
    preceding = (Window.unboundedPreceding, -1)
    intraday_window = (
        Window.partitionBy(key, "_day")
        .orderBy(sort_order(time_col))
        .rowsBetween(*preceding)
    )
    cross_day_window = (
        Window.partitionBy(key).orderBy(sort_order("_day")).rowsBetween(*preceding)
    )
    with_day = df.withColumn("_day", to_date(time_col))
    cross_day_aggregates = with_day.groupBy(key, "_day").agg(
        *[
            aggregate(aggregate(value)).over(cross_day_window).alias(f"_carried_{name}")
            for name, value in values.items()
        ]
    )
    running_aggregates = [
        combine(aggregate(value).over(intraday_window), f"_carried_{name}").alias(name)
        for name, value in values.items()
    ]
    return with_day.join(cross_day_aggregates, [key, "_day"]).select(
        *df.columns, *running_aggregates
    )
