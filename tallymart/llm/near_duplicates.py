"""Near-duplicate detection and removal using a Jaccard similarity self-join on word n-grams."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tallymart.llm import shingles
from tallymart.llm.chosen_path import PathPlan, candidate_edges
from tallymart.llm.corpus import join_by_row_key, or_empty, row_key, text_key
from tallymart.llm.jaccard_links import exact_links
from tallymart.llm.staging import stage, staged
from tallymart.operators.graph import connected_components
from tallymart.operators.joins import skew_join


def jaccard_join(docs: DataFrame, **options) -> DataFrame:
    """Add `class_id`, `class_size` and `n_links` to every row; see `similarity_classes`."""
    return join_by_row_key(docs, similarity_classes(docs, **options).drop("leads"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate to exactly one row per class of `similarity_classes`, keeping the lowest id.

    Null ids sort last. Ties are broken by the lowest text digest, then by the other columns.
    """
    representatives = similarity_classes(docs, count_links=False, **options).where(
        "leads"
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    return (
        docs.select(struct("*").alias("row"), row_key())
        .groupBy("row_key")
        .agg(min_by("row", tiebreaker).alias("row"))
        .join(representatives, "row_key")
        .select("row.*")
    )


@staged
def similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    ngram: int = 5,
    recall: float = 0.999,
    bucket_limit: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking pairs with word n-gram Jaccard similarity >= `threshold`.

    Returns, per `row_key`: `class_id`, the lowest id in its connected component; `class_size`;
    `n_links`, the number of other documents directly linked to it; and `leads`, whether it is the
    class representative. Every link is verified exactly. A pair at the threshold is found with
    probability `recall`, and more similar pairs with higher probability. Identical texts are always
    linked, including duplicate rows. Null, empty and blank texts form a single class. `class_id` is
    null if no member has an id.

    Candidates are generated by the Chosen Path algorithm, with one set per distinct text. Buckets
    and groups with more than `bucket_limit` sets are split, never truncated. If `count_links` is
    false, `n_links` is null and large groups of near-duplicates are much cheaper to process.
    """
    plan = PathPlan(threshold, recall)
    keyed_docs = docs.select(row_key(), "doc_id", or_empty().alias("text"))
    sketches = stage(
        _transform_texts(
            keyed_docs, shingles.add_sketches, ngram, "sketch", "array<smallint>"
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    distinct_texts = stage(
        sketches.groupBy(text_key()).agg(
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            first("sketch").alias("sketch"),
        )
    )

    edges = candidate_edges(
        distinct_texts.select("text_key", "sketch"), plan, bucket_limit
    )
    candidates = stage(
        distinct_texts.join(_label_components(edges, "group"), "text_key").select(
            "first.row_key", "text_key", "copies", "group"
        )
    )
    # Candidates grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    candidate_texts = skew_join(
        keyed_docs.drop("doc_id"), candidates.hint("shuffle_hash"), "row_key"
    )
    candidate_texts = candidate_texts.drop("row_key").distinct()
    shingle_sets = stage(
        _transform_texts(
            candidate_texts, shingles.add_sets, ngram, "shingles", "array<bigint>"
        )
    )
    links = stage(exact_links(shingle_sets, threshold, bucket_limit, count_links))

    degrees = links.groupBy("text_key").agg(F.sum("links").alias("links"))
    labelled_texts = stage(
        distinct_texts.join(_label_components(links, "class"), "text_key", "left")
        .join(degrees, "text_key", "left")
        .select(
            "text_key",
            "copies",
            "first",
            coalesce("class", "text_key").alias("class"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
    )
    classes = labelled_texts.groupBy("class").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    members = skew_join(labelled_texts, classes, "class")
    return skew_join(
        sketches.select("row_key", text_key()).distinct(), members, "text_key"
    ).select(
        "row_key",
        col("leader.doc_id").alias("class_id"),
        "class_size",
        when(lit(count_links), col("n_links")).alias("n_links"),
        (col("row_key") == col("leader.row_key")).alias("leads"),
    )


def _transform_texts(
    df: DataFrame, map_func, ngram: int, output_col: str, output_type: str
) -> DataFrame:
    """Apply an Arrow map function that replaces the `text` column with `output_col`."""
    schema = df.drop("text").withColumn(output_col, lit(None).cast(output_type)).schema
    return df.mapInArrow(partial(map_func, ngram=ngram), schema)


def _label_components(edges: DataFrame, label_col: str) -> DataFrame:
    """Return each `text_key` in `edges`, with its component's lowest key in `label_col`."""
    non_roots = connected_components(edges, "text_key", "other").toDF(
        "text_key", label_col
    )
    return non_roots.union(non_roots.select(label_col, label_col).distinct())
