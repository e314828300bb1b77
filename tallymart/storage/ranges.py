"""Key ranges for partitioning tables and pruning the partitions that a batch reads."""

from functools import reduce
from heapq import nlargest
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, shiftright

# A range spans about a million ids. Range indexes wrap around to cap the partition count.
RANGE_BITS = 20
NUM_RANGES = 4096
MAX_INTERVALS = 32
# A block is an eighth of a range.
BLOCK_BITS = 17


def range_index(key: str) -> Column:
    """Return the index of the range that contains each id in the `key` column."""
    return pmod(shiftright(key, RANGE_BITS), NUM_RANGES).cast("int")


def range_partition_keys(key: str) -> dict[str, Column]:
    """Return range and block repartition keys, which cluster each range into a few tasks."""
    return {"_range": range_index(key), "_block": shiftright(key, BLOCK_BITS)}


class KeyRanges:
    """The key ranges present in a batch, with the batch's minimum and maximum id in each.

    When ids increase over time, a batch spans few ranges and a late-arriving row adds at most one.
    """

    def __init__(self, batch: DataFrame, key: str):
        bounds = (
            batch.where(isnotnull(key))
            .groupBy(range_index(key))
            .agg(F.min(key), F.max(key))
        )
        self.bounds = {index: (low, high) for index, low, high in bounds.collect()}

    def cover(self, key: str) -> Column:
        """Return a predicate covering all the batch's ids. It is pushed down to skip row groups."""
        intervals = sorted(self.bounds.values())
        gaps = {
            i: intervals[i][0] - intervals[i - 1][1] for i in range(1, len(intervals))
        }
        split_points = [
            0,
            *sorted(nlargest(MAX_INTERVALS - 1, gaps, key=gaps.get)),
            len(intervals),
        ]
        predicates = [
            col(key).between(
                intervals[start][0], max(high for _, high in intervals[start:end])
            )
            for start, end in zip(split_points, split_points[1:])
            if start < end
        ]
        return reduce(or_, predicates, lit(False))
