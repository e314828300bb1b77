"""Iterative graph algorithms on edge tables. Intermediates are materialized to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallymart.operators.frames import repartition_for_rows
from tallymart.operators.joins import skew_join
from tallymart.operators.pairs import both_ways
from tallymart.storage.tables import materialize

EDGES_PER_ROW = 256
# Iterations within one query plan reuse a single shuffle of the adjacency lists.
ITERATIONS_PER_WRITE = 5


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Label each `node` with its `component`, the minimum node id in that component.

    The minimum nodes themselves are omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), until every component is a star. Path lengths roughly halve
    in each iteration, the edge count never grows, and no step collects a node's neighbours.
    """
    oriented_edges = edges.select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    )
    current_edges = materialize(
        oriented_edges.where(col("high") != col("low")).distinct()
    )
    while True:
        current_edges = materialize(_small_star(_large_star(current_edges)))
        if current_edges.where("moved").isEmpty():
            return current_edges.select(
                col("high").alias("node"), col("low").alias("component")
            )


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if smaller."""
    return skew_join(edges, _find_min_neighbours(edges, "low"), "low", "left").select(
        "high",
        coalesce("smallest", "low").alias("low"),
        isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    needs_reconnect = col("low") != col("smallest")
    return (
        skew_join(edges, _find_min_neighbours(edges, "high"), "high")
        .select(
            when(needs_reconnect, col("low")).otherwise(col("high")).alias("high"),
            col("smallest").alias("low"),
            (col("moved") | needs_reconnect).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank on an undirected graph, returning `node`, `neighbours` and `score`.

    `edges` lists each edge once, as node, target and weight. Scores start uniform and sum to 1
    after every iteration. Adjacency lists are split into rows of bounded size, so an iteration
    joins far fewer rows than there are edges and a high-degree node still spans many rows.
    """
    edges = materialize(edges)
    directed_edges = both_ways(edges, "node", "target")
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            count("*").alias("neighbours"), F.sum("weight").alias("total")
        )
    )
    bucket = pmod(xxhash64("target"), ceil(col("neighbours") / EDGES_PER_ROW))
    transition = struct("target", (col("weight") / col("total")).alias("share"))
    transitions = skew_join(directed_edges, nodes, "node").select(
        "node", bucket.alias("part"), transition.alias("link")
    )
    adjacency = materialize(
        repartition_for_rows(transitions, 2 * edges.count(), "node", "part")
        .groupBy("node", "part")
        .agg(collect_list("link").alias("links"))
    )

    uniform_score = 1 / max(nodes.count(), 1)
    next_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    scores = nodes.select("node", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = skew_join(adjacency, scores, "node").select(
            "score", inline("links")
        )
        scores = contributions.groupBy("target").agg(next_score).toDF("node", "score")
        if iteration % ITERATIONS_PER_WRITE == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node").select("node", "neighbours", "score")
