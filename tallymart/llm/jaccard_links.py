"""Exact Jaccard verification of candidate groups, without materializing a row per pair."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tallymart.llm import arrays
from tallymart.llm.staging import stage
from tallymart.operators.joins import skew_join
from tallymart.session import get_shuffle_partitions

LINKS_SCHEMA = "text_key string, other string, links bigint"
# Minimum shingle count assumed per set when sizing blocks, which bounds the sets per block.
SHINGLES_PER_SET = 512
MATRIX_CELLS = 1 << 22
ROUNDING_TOLERANCE = 1e-9


def exact_links(
    sets: DataFrame, threshold: float, block_size: int, count_links: bool
) -> DataFrame:
    """Compare the shingle sets within each candidate group by exact Jaccard similarity.

    `sets` has `text_key`, `shingles`, `copies` and `group` (the key of the group's pivot member).
    In the result, edges from `text_key` to `other` span each connected component, and a set's
    `links` sum to the total `copies` of all sets it is linked to.

    By the triangle inequality, *core* sets (within half the maximum Jaccard distance of the pivot)
    are all linked and need no comparison, so a large group of near-duplicates takes linear time.
    Non-core sets are compared with all members in tiles, each a pair of blocks of about
    `block_size` sets. If `count_links` is false, only the edges are valid, and the core expands to
    every set linked to the pivot.
    """
    pivots = sets.where(col("text_key") == col("group")).select(
        "group", col("shingles").alias("pivot")
    )
    size_sum = size("shingles") + size("pivot")
    core_threshold = (1 + threshold) / 2 if count_links else threshold
    in_core = (
        size(array_intersect("shingles", "pivot")) * (1 + core_threshold)
        >= core_threshold * size_sum
    )
    sets = stage(
        skew_join(sets, pivots, "group").withColumn("core", in_core).drop("pivot")
    )

    def count_blocks(condition: Column) -> Column:
        weight = when(condition, greatest(size("shingles"), lit(SHINGLES_PER_SET)))
        return ceil(F.sum(weight.otherwise(0)) / (block_size * SHINGLES_PER_SET))

    group_stats = sets.groupBy("group").agg(
        count_blocks(~col("core")).alias("rim_blocks"),
        count_blocks(col("core")).alias("core_blocks"),
        F.sum(when(col("core"), col("copies"))).alias("core_copies"),
    )
    sets = skew_join(sets, stage(group_stats), "group")
    core_links = sets.where("core").select(
        "text_key",
        col("group").alias("other"),
        (col("core_copies") - col("copies")).alias("links"),
    )
    tile_links = (
        _assign_tiles(sets.where(col("rim_blocks") > 0))
        .repartition(get_shuffle_partitions(sets.sparkSession), "tile")
        .sortWithinPartitions("tile", "block", "text_key")
        .mapInArrow(partial(_compare_tiles, threshold=threshold), LINKS_SCHEMA)
    )
    return core_links.unionByName(tile_links)


def _assign_tiles(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per tile. Non-core (rim) blocks are numbered first."""
    key_hash = xxhash64("text_key")
    n_rim = col("rim_blocks")
    n_core = col("core_blocks")
    block = when(col("core"), n_rim + pmod(key_hash, n_core)).otherwise(
        pmod(key_hash, n_rim)
    )
    n_partners = when(col("core"), n_rim).otherwise(n_rim + n_core)
    tile = concat_ws(
        ":", "group", least("block", "partner"), greatest("block", "partner")
    )
    return (
        sets.withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            tile.alias("tile"), "block", "partner", "text_key", "copies", "shingles"
        )
    )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in arrays.rebatch_by_group(batches, "tile"):
        shingles = batch["shingles"].flatten().to_numpy()
        sizes = batch["shingles"].value_lengths().to_numpy()
        offsets = arrays.lengths_to_offsets(sizes)
        block, partner, copies = (
            batch[name].to_numpy() for name in ("block", "partner", "copies")
        )
        roots = np.arange(len(batch))
        link_counts = np.zeros(len(batch), np.int64)
        for start, end in pairwise(tile_offsets):
            if end - start == 1:
                continue
            tile = slice(start, end)
            overlaps = _intersection_sizes(
                shingles[offsets[start] : offsets[end]], sizes[tile]
            )
            adjacency = (
                overlaps
                >= threshold * (sizes[tile, None] + sizes[tile] - overlaps)
                - ROUNDING_TOLERANCE
            )
            adjacency &= block[tile, None] == partner[tile]
            np.fill_diagonal(adjacency, False)
            link_counts[tile] = adjacency @ copies[tile]
            roots[tile] = start + _find_component_roots(adjacency)
        matched = np.flatnonzero(link_counts)
        keys = batch["text_key"]
        yield pa.record_batch(
            {
                "text_key": keys.take(matched),
                "other": keys.take(roots[matched]),
                "links": link_counts[matched],
            }
        )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    return arrays.component_roots(
        len(adjacency), lambda node, others: adjacency[node, others]
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes for all pairs of distinct sets using binary matrix products."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(arrays.run_offsets(shingles[order]))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = arrays.lengths_to_offsets(doc_freqs)
    chunk_size = max(MATRIX_CELLS // len(sizes), 1)
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    for start in range(0, len(doc_freqs), chunk_size):
        counts = doc_freqs[start : start + chunk_size]
        matrix = np.zeros((len(sizes), len(counts)), np.float32)
        columns = np.repeat(np.arange(len(counts)), counts)
        matrix[rows[offsets[start] : offsets[start + len(counts)]], columns] = 1
        overlaps += (matrix @ matrix.T).astype(np.int32)
    return overlaps
