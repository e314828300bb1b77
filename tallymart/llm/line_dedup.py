"""Remove lines that occur in many documents, using an incrementally built frequency index.

Texts are split on "\\n"; a null or empty text is treated as one empty line. A line's key is the
line with surrounding whitespace trimmed and A-Z lowercased. Only key hashes are shuffled and stored.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from tallymart.llm.corpus import join_by_row_key, digest, or_empty, row_key
from tallymart.llm.expressions import WHITE_SPACE, indexes, let
from tallymart.llm.sorted_runs import SortedRuns
from tallymart.llm.staging import stage, staged
from tallymart.operators.joins import skew_join
from tallymart.storage.tables import new_scratch_folder


def hash_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return `row_key` and per-line `hashes`, with null for keys shorter than `min_chars`."""

    def hash_line(line: Column) -> Column:
        stripped = btrim(line, lit(WHITE_SPACE))
        key = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
        return when(substring(stripped, min_chars, 1) != "", digest(key))

    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    return docs.select(
        row_key(), transform(split(or_empty(), "\n"), hash_line).alias("hashes")
    )


class LineIndex:
    """Document frequency of each line, stored as levelled sorted runs under `folder`.

    Each batch adds one run at level 0. Once there are `fanout` such runs, they are compacted into
    the single level 1 run, which is merged into level 2 once it holds `fanout` times as many
    batches, and so on. A line is no longer counted after it reaches `min_docs`, so an index must be
    reopened with the same or a lower `min_docs`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_docs: int = 10, fanout: int = 3
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.runs = SortedRuns(spark, folder, "key string, n bigint")
        self.min_docs, self.fanout = min_docs, fanout

    def add(self, batch: int, line_hashes: DataFrame) -> None:
        """Add the next batch's `hash_lines` output to the index. Batches are numbered from 0.

        A sort-merge anti join against each existing run filters out lines already known to be
        common. The remaining counts are written as a new run.
        """
        self.runs.expect(batch)
        keys = explode(array_distinct(array_compact("hashes"))).alias("key")
        counts = line_hashes.select(keys).groupBy("key").agg(count("*").alias("n"))
        for run in self.runs.sizes:
            counts = counts.join(self._common(self.runs.read(run)), "key", "left_anti")
        self.runs.commit(self.runs.write(counts), self._newest_size)

    def common_lines(self, line_hashes: DataFrame) -> DataFrame:
        """Return `row_key` and `dropped_lines`, the 0-based positions of currently common lines."""
        exploded = line_hashes.select(
            "row_key", posexplode("hashes").alias("line", "key")
        )
        common_keys = stage(self._common(self.runs.merged()))
        return (
            skew_join(exploded, common_keys, "key", "left_semi")
            .groupBy("row_key")
            .agg(sort_array(collect_set("line")).alias("dropped_lines"))
        )

    def _common(self, counts: DataFrame) -> DataFrame:
        return counts.where(col("n") >= self.min_docs).select("key")

    def _newest_size(self, batches: int) -> int:
        capacity = self.fanout
        while batches % capacity == 0:
            capacity *= self.fanout
        return 1 if capacity == self.fanout else batches % capacity


def drop_lines(docs: DataFrame, common_lines: DataFrame) -> DataFrame:
    """Remove `LineIndex.common_lines` from `text`, and add `n_lines` and `dropped_lines`."""
    dropped_indexes = coalesce("dropped_lines", array().cast("array<int>"))
    lines = split(or_empty(), "\n")

    def join_remaining_lines(all_lines: Column) -> Column:
        kept_indexes = array_except(indexes(size(all_lines)), dropped_indexes)
        return array_join(transform(kept_indexes, lambda i: all_lines[i]), "\n")

    return join_by_row_key(docs, common_lines).withColumns(
        {
            "text": let(lines, join_remaining_lines),
            "n_lines": size(lines),
            "dropped_lines": dropped_indexes,
        }
    )


def remove_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4
) -> DataFrame:
    """Remove every line whose key occurs in at least `min_docs` documents.

    Returns all rows with the rewritten `text`, the original line count `n_lines` and
    `dropped_lines`. A text that is null or has all its lines removed becomes empty. A line repeated
    within a document counts once, duplicate rows count separately, and blank lines are always kept.
    Indexing the corpus in `batches` batches bounds the size of each step and does not affect the
    result.
    """
    return drop_lines(docs, _find_common_lines(docs, min_docs, min_chars, batches))


@staged
def _find_common_lines(
    docs: DataFrame, min_docs: int, min_chars: int, batches: int
) -> DataFrame:
    line_hashes = stage(hash_lines(docs, min_chars))
    index = LineIndex(
        docs.sparkSession, new_scratch_folder(docs.sparkSession), min_docs
    )
    for batch in range(batches):
        index.add(batch, line_hashes.where(pmod(xxhash64("row_key"), batches) == batch))
    return index.common_lines(line_hashes)
