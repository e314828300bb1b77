"""Benchmark decontamination: detect documents that quote or paraphrase benchmark items.

Passages are scored by word-level longest common subsequence (LCS) and checked for the answer.
The prefilter only prunes passages that provably cannot match, so results equal a brute-force scan.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct

from tallymart.llm import arrays
from tallymart.llm.corpus import join_by_row_key, or_empty, row_key
from tallymart.llm.staging import stage, staged
from tallymart.llm.word_search import (
    BLOCK_WORDS,
    QUERY_WORDS,
    PhraseIndex,
    OverlapPrefilter,
    word_hashes,
)
from tallymart.operators.frames import union_all
from tallymart.operators.joins import skew_join

LEAKS_SCHEMA = "row_key string, item_id bigint, overlap double, answered boolean"
PASSAGE_WORDS = 32
STRIDE = 16
CLOSING_WORDS = 5
QUERIES_PER_SCAN = 1024


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying a match as a benchmark leak."""

    # Minimum fraction of an item's words that must appear in order within a window 1.5 times the
    # item's length. The lower threshold applies when the answer appears nearby.
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    # Minimum number of matching words. Items shorter than this are never reported.
    min_words: int = 6
    # An exact match of this many consecutive words is a leak regardless of the overlap ratio.
    min_run: int = 13

    @property
    def run_words(self) -> int:
        """Minimum length of an exact n-gram match that counts as a leak on its own."""
        return max(self.min_run, self.min_words)

    def needed(self, length: int, answered: bool) -> int:
        """Return the minimum LCS length for a passage of `length` words to count as leaked."""
        min_ratio = max(
            self.min_overlap_with_answer, 0 if answered else self.min_overlap
        )
        return max(self.min_words, math.ceil(min_ratio * length))


class PassageQuery(NamedTuple):
    """Word hashes of one benchmark item passage and of the item's answer."""

    item_id: int | None
    words: np.ndarray
    answer: list[int]


@staged
def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per document and leaked item: `row_key`, `item_id`, `overlap`, `answered`.

    `benchmark` has an integer `item_id`, `text` and an optional `answer`, which defaults to the
    item's last words. Long items are split into overlapping passages of up to 64 words. An item
    has leaked if any passage matches, or if any `min_run` consecutive words match exactly. Case and
    punctuation are ignored. Null and empty texts on either side never match. Items with the same
    id, or with a null id, are treated as one item.

    Items are processed in chunks of bounded size. Each chunk is shipped to the tasks and costs one
    scan of the corpus. The corpus is never shuffled.
    """
    leak_dfs = [docs.sparkSession.createDataFrame([], LEAKS_SCHEMA).limit(0)]
    texts = docs.select(row_key(), or_empty().alias("text"))
    queries = _iter_queries(benchmark, criteria)
    while query_chunk := list(islice(queries, QUERIES_PER_SCAN)):
        search = partial(_find_leaks_in_batches, queries=query_chunk, criteria=criteria)
        leak_dfs.append(stage(texts.mapInArrow(search, LEAKS_SCHEMA)))
    return (
        union_all(leak_dfs)
        .groupBy("row_key", "item_id")
        .agg(F.max("overlap").alias("overlap"), bool_or("answered").alias("answered"))
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Add `contaminated`, `n_items`, and the best match's `item_id` and `overlap` to every row.

    Ties are broken by the lowest item id. See `find_leaks`.
    """
    best_match = F.min(struct(-col("overlap"), "item_id"))
    leaks_by_doc = find_leaks(docs, benchmark, criteria).groupBy("row_key")
    leaks_by_doc = leaks_by_doc.agg(
        lit(True).alias("contaminated"),
        count("*").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.max("overlap").alias("overlap"),
    )
    return join_by_row_key(docs, leaks_by_doc).fillna(
        {"contaminated": False, "n_items": 0, "overlap": 0.0}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the rows reported by `find_leaks` and return the rest unchanged."""
    leaked_keys = find_leaks(docs, benchmark, criteria).select("row_key")
    keyed_docs = docs.select(struct("*").alias("row"), row_key())
    return skew_join(keyed_docs, leaked_keys, "row_key", "left_anti").select("row.*")


def lcs_length(
    position_masks: dict[int, int], length: int, words: Iterable[int]
) -> int:
    """Compute the LCS length using Hyyrö's bit-parallel algorithm (2004).

    `position_masks` maps each word of a sequence of `length` words to a bitmask of its positions.
    """
    unmatched = full_mask = (1 << length) - 1
    for word in words:
        if matches := unmatched & position_masks.get(word, 0):
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return length - unmatched.bit_count()


def _has_common_ngram(
    position_masks: dict[int, int], words: Sequence[int], size: int
) -> bool:
    """Return whether `words` and the sequence in `position_masks` share a `size`-word n-gram."""
    word_masks = end_masks = [position_masks.get(word, 0) for word in words]
    for step in range(1, size):
        end_masks = [end << 1 & mask for end, mask in zip(end_masks, word_masks[step:])]
    return any(end_masks)


def _iter_queries(
    benchmark: DataFrame, criteria: LeakCriteria
) -> Iterator[PassageQuery]:
    """Yield all item passages in deterministic order, fetching one partition at a time."""
    answer = col("answer").cast("string") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        or_empty().alias("text"),
        or_empty(answer).alias("answer"),
    )
    for item in (
        items.distinct()
        .orderBy(*items.columns)
        .toLocalIterator(prefetchPartitions=True)
    ):
        hashes, offsets = word_hashes(pa.array([item.text, item.answer]))
        words, answer_words = np.split(hashes, [offsets[1]])
        expected_answer = answer_words.tolist() or words[-CLOSING_WORDS:].tolist()
        if len(words) >= criteria.min_words:
            for passage in _split_passages(words, criteria.run_words):
                yield PassageQuery(item.item_id, passage, expected_answer)


def _split_passages(words: np.ndarray, ngram_size: int) -> list[np.ndarray]:
    """Split an item into equal parts, adding sliding windows so no n-gram is lost at a boundary."""
    parts = np.array_split(np.arange(len(words)), math.ceil(len(words) / QUERY_WORDS))
    size = len(parts[0])
    stride = min(max(size - ngram_size + 1, 1), STRIDE)
    spans = {(part[0], part[-1] + 1) for part in parts}
    spans |= {
        (start, start + size) for start in range(0, len(words) - size + 1, stride)
    }
    return [words[start:end] for start, end in sorted(spans)]


class _CandidateIndex:
    """Generates candidates for `_verify_candidate`: no false negatives, few false positives."""

    def __init__(self, queries: Sequence[PassageQuery], criteria: LeakCriteria):
        self.queries = queries
        lengths = np.array([len(query.words) for query in queries])
        self.sieve = OverlapPrefilter(
            [query.words for query in queries], lengths + lengths // 2
        )
        self.with_answer = np.array(
            [criteria.needed(length, True) for length in lengths]
        )
        self.alone = np.array([criteria.needed(length, False) for length in lengths])
        suffixes = [
            np.array(query.answer[-CLOSING_WORDS:], np.uint64) for query in queries
        ]
        self.answers = PhraseIndex(suffixes)
        self.reach = (
            np.array([sum(_context_window(query)) for query in queries]) + BLOCK_WORDS
        )
        ngrams = [
            (query_id, query.words[end - criteria.run_words : end])
            for query_id, query in enumerate(queries)
            for end in range(criteria.run_words, len(query.words) + 1)
        ]
        self.runs = PhraseIndex([ngram for _, ngram in ngrams])
        self.holders: dict[int, set[int]] = {}
        for (query_id, _), ngram_id in zip(ngrams, self.runs.ids.tolist()):
            self.holders.setdefault(ngram_id, set()).add(query_id)

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return candidates as (document index, start word offset, query index) tuples."""
        candidates, doc_offsets = set(), offsets.tolist()
        for block_start, query_id in {*self._overlapping(words), *self._quoting(words)}:
            before, after = _context_window(self.queries[query_id])
            block_end = min(block_start + BLOCK_WORDS, len(words))
            for i in range(
                bisect_right(doc_offsets, block_start) - 1,
                bisect_left(doc_offsets, block_end),
            ):
                doc_start = doc_offsets[i]
                size = doc_offsets[i + 1] - doc_offsets[i]
                min_start = (
                    max((block_start - doc_start - after) // STRIDE + 1, 0) * STRIDE
                )
                limit = min(block_end - doc_start + before, max(size - STRIDE, 1))
                candidates.update(
                    (i, start, query_id) for start in range(min_start, limit, STRIDE)
                )
        return candidates

    def _overlapping(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (block offset, query index) for blocks where a large enough overlap may start."""
        positions, answer_ids = self.answers.search(words)
        thresholds = np.where(
            np.isin(self.answers.ids, answer_ids), self.with_answer, self.alone
        )
        # Pack (answer id, position) into sorted keys, spaced so range lookups never cross answers.
        spacing = len(words) + self.reach.max()
        keys = np.sort(answer_ids * spacing + positions)
        for block_starts, query_ids, overlaps in self.sieve.search(words, thresholds):
            probes = self.answers.ids[query_ids] * spacing + block_starts
            radius = self.reach[query_ids]
            has_answer = np.searchsorted(keys, probes - radius) < np.searchsorted(
                keys, probes + radius
            )
            is_candidate = has_answer | (overlaps >= self.alone[query_ids])
            yield from zip(
                block_starts[is_candidate].tolist(), query_ids[is_candidate].tolist()
            )

    def _quoting(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (block offset, query index) for blocks where an exact n-gram match may start."""
        positions, ids = self.runs.search(words)
        for block_start, ngram_id in zip(
            (positions - positions % BLOCK_WORDS).tolist(), ids.tolist()
        ):
            for query_id in self.holders[ngram_id]:
                yield block_start, query_id


def _find_leaks_in_batches(
    batches: Iterable[pa.RecordBatch],
    queries: Sequence[PassageQuery],
    criteria: LeakCriteria,
) -> Iterator[pa.RecordBatch]:
    candidate_index = _CandidateIndex(queries, criteria)
    for batch in arrays.slice_batches(batches, "text"):
        words, offsets = word_hashes(batch["text"])
        leaks = set()
        for doc_idx, start, query_id in candidate_index.search(words, offsets):
            doc_words = words[offsets[doc_idx] : offsets[doc_idx + 1]]
            if match := _verify_candidate(
                queries[query_id], doc_words, start, criteria
            ):
                leaks.add((doc_idx, queries[query_id].item_id, *match))
        if leaks:
            doc_indices, item_ids, overlaps, has_answer = map(list, zip(*leaks))
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"].take(doc_indices),
                    "item_id": pa.array(item_ids, pa.int64()),
                    "overlap": overlaps,
                    "answered": has_answer,
                }
            )


def _context_window(query: PassageQuery) -> tuple[int, int]:
    """Return the lookbehind and lookahead, in words, relative to the start of a passage."""
    return len(query.words), PASSAGE_WORDS + len(query.words) + len(query.answer)


def _verify_candidate(
    query: PassageQuery, words: np.ndarray, start: int, criteria: LeakCriteria
) -> tuple[float, bool] | None:
    """Return (overlap ratio, answer found nearby) if the candidate is a leak, otherwise None."""
    length, answer = len(query.words), query.answer
    before, after = _context_window(query)
    context = words[max(start - before, 0) : start + after].tolist()
    position_masks: dict[int, int] = {}
    for position, word in enumerate(query.words.tolist()):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    min_lcs = min(criteria.needed(length, True), criteria.run_words)
    if lcs_length(position_masks, length, context) < min_lcs:
        return None
    slack = length // 2
    best_lcs = max(
        lcs_length(position_masks, length, context[i : i + length + slack])
        for i in range(0, len(context), max(slack // 2, 1))
    )
    has_answer = any(
        context[i : i + len(answer)] == answer for i in range(len(context))
    )
    meets_threshold = best_lcs >= criteria.needed(length, has_answer)
    if meets_threshold or _has_common_ngram(
        position_masks, context, criteria.run_words
    ):
        return best_lcs / length, has_answer
    return None
