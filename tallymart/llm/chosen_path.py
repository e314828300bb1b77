"""Candidate generation for set similarity joins using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018). Each
run starts with all sets in one bucket. At each level, the bucket's path seeds a sample of tokens,
and sets that share them go to the same child bucket. The branching factor is just large enough that
a pair at the threshold is expected to collide in one branch, while less similar pairs separate.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from tallymart.llm import arrays
from tallymart.llm.shingles import SKETCH_SIZE
from tallymart.llm.staging import stage
from tallymart.operators.frames import union_all
from tallymart.operators.joins import skew_join

MAX_TOKENS_PER_STEP = 8
# Buckets up to this multiple of the brute-force comparison limit are split within a single task.
BUCKETS_PER_TASK = 16
BUCKET_EDGES_SCHEMA = "text_key string, other string, depth bigint"


class PathPlan:
    """Branching parameters and run count to find pairs at `threshold` with probability `recall`."""

    def __init__(self, threshold: float, recall: float):
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        self.threshold, self.recall = threshold, recall
        # Sample the most tokens per step that give threshold pairs a collision probability >= 0.5.
        counts = range(1, MAX_TOKENS_PER_STEP + 1)
        self.tokens = max(
            (count for count in counts if threshold**count >= 0.5), default=1
        )
        self.forks = math.ceil(threshold**-self.tokens)
        # Minimum matching sketch positions for a candidate. Uses half of the false-negative budget.
        self.cutoff = int(
            np.searchsorted(np.cumsum(self._agreements()), (1 - recall) / 2)
        )

    def recall_after(self, depths: Sequence[int]) -> float:
        """Return the probability that runs of the given depths find a pair at the threshold."""
        collision_prob = (np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE) ** self.tokens
        miss_prob = np.ones(SKETCH_SIZE + 1)
        for depth in depths:
            run_miss_prob = 0.0
            for _ in range(depth):
                run_miss_prob = (
                    1 - collision_prob + collision_prob * run_miss_prob
                ) ** self.forks
            miss_prob *= run_miss_prob
        return float((self._agreements() * (1 - miss_prob))[self.cutoff :].sum())

    def runs_needed(self, depths: Sequence[int]) -> int:
        """Count the extra runs needed for the target recall, assuming the maximum depth so far."""
        extra_depths = []
        while self.recall_after([*depths, *extra_depths]) < self.recall:
            extra_depths.append(max(depths, default=1))
        return len(extra_depths)

    def _agreements(self) -> np.ndarray:
        """Return the binomial PMF of the sketch match count for a pair at the threshold."""
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


class Level(NamedTuple):
    """One recursion level: all members, small-bucket members, and edges to dense-bucket pivots."""

    members: DataFrame
    small: DataFrame
    stars: DataFrame | None


def candidate_edges(
    sketches: DataFrame, plan: PathPlan, bucket_limit: int
) -> DataFrame:
    """Return edges from `text_key` to `other` that connect sets with similar sketches.

    Each bucket emits a spanning forest rather than all pairs. Runs execute in rounds. Deeper
    recursion misses more pairs, so rounds repeat until the observed depths meet the target recall.
    Only pairs that shared a split bucket can be missed this way, so later rounds skip other sets.
    """
    edges, depths = [], []
    while num_runs := plan.runs_needed(depths):
        members = _initial_buckets(
            sketches, range(len(depths), len(depths) + num_runs), plan
        )
        levels = list(_split_buckets(members, plan, BUCKETS_PER_TASK * bucket_limit))
        bucket_edges = stage(
            union_all(level.small for level in levels)
            .repartition("path")
            .sortWithinPartitions("path", "text_key")
            .mapInArrow(
                partial(_find_bucket_edges, plan=plan, bucket_limit=bucket_limit),
                BUCKET_EDGES_SCHEMA,
            )
        )
        depths += [
            len(levels) + (bucket_edges.agg(F.max("depth")).first()[0] or 0)
        ] * num_runs
        edges += [
            bucket_edges.drop("depth"),
            *(level.stars for level in levels if level.stars),
        ]
        split_members = [
            bucket_edges.where(col("depth") > 0),
            *(level.members for level in levels[1:2]),
        ]
        if max(depths) > 1:
            keys = union_all(df.select("text_key") for df in split_members).distinct()
            sketches = stage(sketches.join(keys, "text_key"))
    return union_all(edges)


def _initial_buckets(sketches: DataFrame, run_ids: range, plan: PathPlan) -> DataFrame:
    """Assign first-level buckets. Most are singletons, so drop those before joining sketches."""
    roots = sketches.withColumn("path", explode(lit(list(run_ids))))
    members = stage(roots.select("text_key", explode(_child_paths(plan)).alias("path")))
    shared_paths = members.groupBy("path").count().where(col("count") > 1)
    return skew_join(members, shared_paths, "path", "left_semi").join(
        sketches, "text_key"
    )


def _split_buckets(
    members: DataFrame, plan: PathPlan, task_limit: int
) -> Iterator[Level]:
    """Split buckets of `path`, `text_key` and `sketch` rows via shuffles until each fits in a task.

    A large bucket is dense if its mean similarity to the pivot meets the candidate cutoff.
    Splitting would not shrink it, so all its sets are linked directly to the pivot.
    """
    while True:
        members = stage(members)
        pivot = F.min(struct("text_key", "sketch")).alias("pivot")
        buckets = members.groupBy("path").agg(F.count("*").alias("size"), pivot)
        large_buckets = stage(buckets.where(col("size") > task_limit))
        if large_buckets.isEmpty():
            yield Level(members, members, None)
            return
        matches = F.filter(
            "sketch", lambda value, position: value == col("pivot.sketch")[position]
        )
        large_buckets = stage(
            skew_join(members, large_buckets, "path")
            .groupBy("path", col("pivot.text_key").alias("other"))
            .agg((avg(size(matches)) >= plan.cutoff).alias("dense"))
        )
        star_edges = skew_join(members, large_buckets.where("dense"), "path").select(
            "text_key", "other"
        )
        yield Level(
            members, skew_join(members, large_buckets, "path", "left_anti"), star_edges
        )
        members = skew_join(
            members, large_buckets.where("not dense"), "path", "left_semi"
        )
        members = members.withColumn("path", explode(_child_paths(plan)))


def _child_paths(plan: PathPlan) -> Column:
    """Return a set's child paths, each a hash of `path`, the branch and the sampled tokens."""

    def sample_token(branch: int, draw: int) -> Column:
        position = pmod(xxhash64("path", lit(branch), lit(draw)), SKETCH_SIZE)
        return col("sketch")[position.cast("int")]

    return array(
        *[
            xxhash64(
                "path",
                lit(branch),
                *[sample_token(branch, draw) for draw in range(plan.tokens)],
            )
            for branch in range(plan.forks)
        ]
    )


def _find_bucket_edges(
    batches: Iterable[pa.RecordBatch], plan: PathPlan, bucket_limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each bucket. Every set in a split bucket gets a row with its depth."""
    for batch, bucket_offsets in arrays.rebatch_by_group(batches, "path"):
        sketches = batch["sketch"].flatten().to_numpy().reshape(-1, SKETCH_SIZE)
        paths = batch["path"].to_numpy().view(np.uint64)
        keys = batch["text_key"]
        edges, depths = [], np.zeros(len(batch), np.int64)
        for start, end in pairwise(bucket_offsets):
            members = np.arange(start, end)
            for leaf, depth in _iter_leaf_buckets(
                sketches, members, paths[start], plan, bucket_limit
            ):
                edges.append(
                    np.stack(
                        [leaf, leaf[_cluster_sketches(sketches[leaf], plan.cutoff)]],
                        axis=1,
                    )
                )
                depths[leaf] = np.maximum(depths[leaf], depth)
        src, dst = np.unique(np.concatenate(edges), axis=0).T
        emit_mask = (src != dst) | (depths[src] > 0)
        columns = [
            keys.take(src[emit_mask]),
            keys.take(dst[emit_mask]),
            depths[src[emit_mask]],
        ]
        yield pa.record_batch(columns, ["text_key", "other", "depth"])


def _iter_leaf_buckets(
    sketches: np.ndarray,
    members: np.ndarray,
    path: int,
    plan: PathPlan,
    bucket_limit: int,
    depth: int = 0,
) -> Iterator[tuple[np.ndarray, int]]:
    """Recursively split a bucket in memory, yielding each small or dense leaf with its depth."""
    if (
        len(members) <= bucket_limit
        or _count_sketch_matches(sketches, members[0], members).mean() >= plan.cutoff
    ):
        yield members, depth
        return
    rng = np.random.default_rng(path)
    for positions in rng.integers(SKETCH_SIZE, size=(plan.forks, plan.tokens)):
        bucket_ids = np.unique(
            sketches[members[:, None], positions], axis=0, return_inverse=True
        )[1]
        order = np.argsort(bucket_ids, kind="stable")
        for start, end in pairwise(arrays.run_offsets(bucket_ids[order])):
            child_members = members[order[start:end]]
            yield from _iter_leaf_buckets(
                sketches,
                child_members,
                rng.integers(2**63),
                plan,
                bucket_limit,
                depth + 1,
            )


def _count_sketch_matches(
    sketches: np.ndarray, index: int, other_indices: np.ndarray
) -> np.ndarray:
    return (sketches[other_indices] == sketches[index]).sum(axis=1)


def _cluster_sketches(sketches: np.ndarray, cutoff: int) -> np.ndarray:
    def is_similar(index: int, other_indices: np.ndarray) -> np.ndarray:
        return _count_sketch_matches(sketches, index, other_indices) >= cutoff

    return arrays.component_roots(len(sketches), is_similar)
