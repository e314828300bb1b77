"""Exact deduplication of long substrings, using a logarithmic number of suffix arrays.

The suffix arrays are sparse, following Grabowski and Raniszewski, "Sampled suffix array with
minimizers" (2017): they store about one in 77 suffixes, sorted by their first 48 bytes. Identical
windows always share a sampled suffix, so merging the arrays finds every candidate location for a
long match. Only the text around those candidates is then fully sorted.
"""

import math
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tallymart.llm import suffix_arrays
from tallymart.llm.corpus import join_by_row_key, digest, or_empty, row_key, text_key
from tallymart.llm.sorted_runs import SortedRuns
from tallymart.llm.staging import COMPRESSION, stage, staged, step_settings
from tallymart.operators.frames import union_all
from tallymart.operators.joins import skew_join
from tallymart.session import get_shuffle_partitions
from tallymart.storage.tables import new_scratch_folder, scratch_scope

WINDOWS_PER_PIECE = 16_384
LOCATION_SCHEMA = "text_key string, start int, windows int"


def text_pieces(docs: DataFrame, length: int = 200) -> DataFrame:
    """Split each distinct text into overlapping pieces: `text_key`, `start`, `bytes` and `copies`.

    Every window of `length` bytes falls in exactly one piece, so no later step loads a long text.
    """
    texts = docs.select(
        digest(or_empty()).alias("text_key"), or_empty().cast("binary").alias("bytes")
    ).where(F.length("bytes") >= length)
    starts = sequence(lit(0), F.length("bytes") - length, lit(WINDOWS_PER_PIECE))
    piece = substring("bytes", col("start") + 1, lit(WINDOWS_PER_PIECE + length - 1))
    return (
        texts.withColumn("start", explode(starts))
        .groupBy("text_key", "start", piece.alias("bytes"))
        .agg(count("*").alias("copies"))
    )


class SuffixIndex:
    """Incremental suffix array index, stored under `folder` in levels of 1, 2, 4, ... batches.

    Levels of equal size are merged immediately, as in Bentley and Saxe's logarithmic method. After
    n batches, both the level count and the rewrites per suffix are at most log2(n) + 1.
    Suffixes with the same first `depth` bytes share one entry, so a passage in a billion documents
    still takes one row. An index must be reopened with the same `length` and `depth`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, length: int = 200, depth: int = 48
    ):
        if not suffix_arrays.GRAM_BYTES <= depth <= length:
            raise ValueError(
                f"depth must lie between {suffix_arrays.GRAM_BYTES} and length"
            )
        self.spark = spark
        self.length = length
        self.depth = depth
        self.levels = SortedRuns(spark, folder, suffix_arrays.SAMPLED_SCHEMA)

    def add(self, batch_id: int, pieces: DataFrame) -> None:
        """Index the next batch's `text_pieces` and record its matches. Batch ids start at 0.

        The batch's suffix array is merge-joined with each level. A location is recorded when its
        key first becomes a duplicate, so matches cover previously indexed texts as well as new ones.
        """
        self.levels.expect(batch_id)
        location_cols = ["text_key", "start", "windows"]
        sample = partial(
            suffix_arrays.sample_suffixes, length=self.length, depth=self.depth
        )
        with step_settings(self.spark), scratch_scope():
            fragments = pieces.select("text_key", "start", "bytes")
            suffixes = stage(fragments.mapInArrow(sample, suffix_arrays.SAMPLED_SCHEMA))
            entries = suffixes.groupBy("key").agg(
                F.sum("n").alias("n"),
                *[first(name).alias(name) for name in location_cols],
            )
            run = self.levels.write(entries)
            new_df = self.levels.read(run)

            duplicate_groups = new_df.where(col("n") > 1).select(_group_hash())
            batch_matches = skew_join(
                suffixes.select(_group_hash(), *location_cols),
                duplicate_groups,
                "group",
                "left_semi",
            )
            match_dfs = [batch_matches.select(location_cols)]
            for old_df in map(self.levels.read, self.levels.sizes):
                structs = [
                    struct(*[df[name] for name in ("n", *location_cols)])
                    for df in (new_df, old_df)
                ]
                level_matches = new_df.join(old_df, "key").select(
                    inline(array(*structs))
                )
                match_dfs.append(
                    level_matches.where(col("n") == 1).select(location_cols)
                )
            union_all(match_dfs).write.parquet(
                self._matches(batch_id), "append", compression=COMPRESSION
            )
        self.levels.commit(run, lambda num_batches: num_batches & -num_batches)

    def matches(self) -> DataFrame:
        """Return the ranges of candidate duplicate windows as `text_key`, `start` and `windows`."""
        paths = map(self._matches, range(self.levels.batches))
        return self.spark.read.schema(LOCATION_SCHEMA).parquet(*paths).distinct()

    def _matches(self, batch_id: int) -> str:
        return f"{self.levels.folder}/matches/{batch_id}"


def repeated_spans(
    pieces: DataFrame,
    matches: DataFrame,
    length: int = 200,
    depth: int = 48,
    group_limit: int = 200_000,
) -> DataFrame:
    """Return `text_key` and `removed`, the sorted, maximal byte spans of duplicate windows.

    `pieces` must be the `text_pieces` of all indexed documents combined, and `matches` must come
    from their index. No task sorts more than `group_limit` bytes for one key; larger groups are
    split using longer keys, without losing matches.
    """
    locations = matches.withColumn(
        "piece", col("start") - col("start") % WINDOWS_PER_PIECE
    )
    fragment_bytes = substring(
        "bytes", col("start") - col("piece") + 1, col("windows") + (length - 1)
    )
    fragments = locations.join(
        pieces.withColumnRenamed("start", "piece"), ["text_key", "piece"]
    )
    fragments = fragments.select("text_key", "start", fragment_bytes.alias("bytes"))
    duplicate_text_spans = _fragment_spans(pieces.where(col("copies") > 1))
    return _merge_spans(
        union_all(
            [
                duplicate_text_spans,
                *_find_duplicate_spans(fragments, length, depth, group_limit),
            ]
        )
    )


def _find_duplicate_spans(
    fragments: DataFrame, length: int, depth: int, group_limit: int
) -> Iterator[DataFrame]:
    """Yield the spans of windows that occur more than once across the fragments.

    In oversized groups, identical fragments are detected by counting. The deduplicated fragments
    are then resampled at a greater depth, which separates texts that share only a short substring.
    """
    find_duplicates = partial(suffix_arrays.repeated_windows, length=length)
    while True:
        sample = partial(
            suffix_arrays.sample_suffixes, length=length, depth=depth, with_bytes=True
        )
        sampled = fragments.mapInArrow(sample, suffix_arrays.SAMPLED_WITH_BYTES_SCHEMA)
        sampled = stage(sampled.select("*", _group_hash()).drop("key", "n"))
        end = (col("start") + col("windows") + (length - 1)).alias("end")
        yield sampled.where("repeated").select("text_key", "start", end)
        sampled = sampled.where(isnotnull("bytes"))
        group_sizes = sampled.groupBy("group").agg(
            F.sum(col("windows") + length).alias("size")
        )
        oversized_groups = stage(
            group_sizes.where(col("size") > group_limit).select("group")
        )
        yield (
            skew_join(sampled, oversized_groups, "group", "left_anti")
            .repartition(get_shuffle_partitions(sampled.sparkSession), "group")
            .sortWithinPartitions("group")
            .mapInArrow(find_duplicates, suffix_arrays.SPANS_SCHEMA)
        )
        if oversized_groups.isEmpty():
            return
        remaining = stage(skew_join(sampled, oversized_groups, "group", "left_semi"))
        distinct_fragments = stage(
            remaining.groupBy("bytes").agg(
                count("*").alias("n"), F.min(struct("text_key", "start")).alias("first")
            )
        )
        content_hash = digest(col("bytes")).alias("content")
        duplicate_hashes = distinct_fragments.where(col("n") > 1).select(content_hash)
        yield skew_join(
            _fragment_spans(remaining, content_hash),
            duplicate_hashes,
            "content",
            "left_semi",
        ).drop("content")
        fragments = distinct_fragments.select("first.*", "bytes")
        if depth == length:
            # Each group now holds one distinct window, in runs of varying length, so it is small.
            group_limit = math.inf
        depth = length - (length - depth) // 4


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 200,
    depth: int = 48,
    batches: int = 4,
    group_limit: int = 200_000,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes, and matches never span document boundaries. All occurrences
    are removed, including the first, even if they overlap, share a document or come from duplicate
    rows. Null texts and texts shorter than `length` are unaffected. Returns every row with
    `removed`, the maximal removed spans as start and exclusive end, and `kept`, the remaining bytes.
    A span may split a multi-byte character, so `kept` is binary. `depth`, `batches` and
    `group_limit` only affect performance, not the result.
    """
    docs_with_spans = join_by_row_key(
        docs, _find_repeats(docs, length, depth, batches, group_limit)
    )
    text_bytes = or_empty().cast("binary")
    cut_spans_udf = arrow_udf(suffix_arrays.cut_spans, "binary")
    return docs_with_spans.withColumns(
        {
            "kept": coalesce(
                cut_spans_udf(when(isnotnull("removed"), text_bytes), "removed"),
                text_bytes,
            ),
            "removed": coalesce("removed", array()),
        }
    )


@staged
def _find_repeats(
    docs: DataFrame, length: int, depth: int, batches: int, group_limit: int
) -> DataFrame:
    batch_id = pmod(xxhash64("text_key"), batches)
    pieces = stage(text_pieces(docs, length).withColumn("batch", batch_id), "batch")
    matches = _index_batches(pieces, length, depth, batches)
    spans = repeated_spans(pieces, matches, length, depth, group_limit)
    row_keys = docs.select(row_key()).distinct().select("row_key", text_key())
    return skew_join(row_keys, spans, "text_key").select("row_key", "removed")


@staged
def _index_batches(
    pieces: DataFrame, length: int, depth: int, batches: int
) -> DataFrame:
    index = SuffixIndex(
        pieces.sparkSession, new_scratch_folder(pieces.sparkSession), length, depth
    )
    for batch_id in range(batches):
        index.add(batch_id, pieces.where(col("batch") == batch_id))
    return index.matches()


def _group_hash() -> Column:
    """Hash `key` to a compact group id. Collisions only cause extra comparisons."""
    return xxhash64("key").alias("group")


def _fragment_spans(fragments: DataFrame, *extra_cols: Column) -> DataFrame:
    end = col("start") + F.length("bytes")
    return fragments.select("text_key", "start", end.alias("end"), *extra_cols)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window_spec = Window.partitionBy("text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_span_id = F.sum("opens").over(window_spec)
    return (
        spans.withColumn("opens", when(col("start") <= prev_max_end, 0).otherwise(1))
        .withColumn("run", merged_span_id)
        .groupBy("text_key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("text_key")
        .agg(sort_array(collect_list("span")).alias("removed"))
    )
