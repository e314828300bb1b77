"""Find candidate query matches in a word sequence, using filters with no false negatives.

Words are lower-cased runs of letters and digits. Hash collisions can only add false positives.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallymart.llm import arrays

TERM_BITS = 20
# Maximum query length: each word takes one bit of a 64-bit mask.
QUERY_WORDS = 64
BLOCK_WORDS = 8
BLOCKS_PER_BATCH = 2048
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and each text's offsets into the hash array."""
    normalized_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")
    return arrays.hash_words(normalized_texts, SEPARATORS)


class OverlapPrefilter:
    """Upper-bound the longest common subsequence (LCS) of each query and a window of its width.

    The most frequent third of a query's words is assumed to match and the rest are counted. The
    LCS is computed only where that total could reach the threshold.
    """

    def __init__(self, queries: Sequence[np.ndarray], widths: np.ndarray):
        terms = [_extract_term_ids(words) for words in queries]
        vocabulary, frequencies = np.unique(np.concatenate(terms), return_counts=True)
        # Maps each term to its lookup table row. Out-of-vocabulary terms share the last, zero row.
        self.rows = np.full(1 << TERM_BITS, -1, np.int32)
        self.rows[vocabulary] = np.arange(len(vocabulary))
        # A term's per-query index into `masks`, which holds a bitmask of its positions.
        self.numbers = np.zeros((len(vocabulary) + 1, len(queries)), np.uint8)
        self.masks = np.zeros((len(queries), QUERY_WORDS + 1), np.uint64)
        self.counted = np.zeros(self.numbers.shape, np.uint8)
        self.granted = np.zeros(len(queries), np.int64)
        # Number of blocks needed to cover any window that starts in the first block.
        self.spans = 1 + -(-(widths - 1) // BLOCK_WORDS)
        bits = np.uint64(1) << np.arange(QUERY_WORDS, dtype=np.uint64)
        for query_id, query_terms in enumerate(terms):
            rows, inverse, counts = np.unique(
                self.rows[query_terms], return_inverse=True, return_counts=True
            )
            self.numbers[rows, query_id] = 1 + np.arange(len(rows))
            np.bitwise_or.at(
                self.masks[query_id], 1 + inverse, bits[: len(query_terms)]
            )
            order = np.argsort(-frequencies[rows], kind="stable")
            is_frequent = np.cumsum(counts[order]) <= len(query_terms) // 3
            self.granted[query_id] = counts[order[is_frequent]].sum()
            self.counted[rows[order[~is_frequent]], query_id] = 1

    def search(
        self, words: np.ndarray, min_overlap: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Find candidate start blocks for windows that share `min_overlap` words with a query.

        Yields arrays of block start positions, query ids and overlap upper bounds.
        """
        max_span = int(self.spans.max())
        padding = np.full(
            -len(words) % BLOCK_WORDS + max_span * BLOCK_WORDS, -1, np.int32
        )
        blocks = np.concatenate([self.rows[_extract_term_ids(words)], padding]).reshape(
            -1, BLOCK_WORDS
        )
        min_counts = np.clip(min_overlap - self.granted, 0, 255).astype(np.uint8)
        for offset in range(0, len(blocks) - max_span, BLOCKS_PER_BATCH):
            batch = blocks[offset : offset + BLOCKS_PER_BATCH + max_span]
            is_candidate = (
                self._counts(batch, len(batch) - max_span) >= min_counts[:, None]
            )
            query_ids, starts = np.divmod(
                np.flatnonzero(is_candidate), is_candidate.shape[1]
            )
            lcs_lengths = self._subsequences(batch, starts, query_ids)
            passed = lcs_lengths >= min_overlap[query_ids]
            yield (offset + starts[passed]) * BLOCK_WORDS, query_ids[
                passed
            ], lcs_lengths[passed]

    def _counts(self, blocks: np.ndarray, num_starts: int) -> np.ndarray:
        """Count each query's rarer terms in the span from each of the first `num_starts` blocks."""
        counts = np.zeros((len(blocks) + 1, len(self.spans)), np.uint8)
        for column in blocks.T:
            counts[1:] += self.counted.take(column, axis=0)
        # The prefix sums overflow, but a span has under 256 words, so their differences are exact.
        prefix_sums = sliding_window_view(
            np.cumsum(counts.T, axis=1, dtype=np.uint8), num_starts, axis=1
        )
        return prefix_sums[np.arange(len(self.spans)), self.spans] - prefix_sums[:, 0]

    def _subsequences(
        self, blocks: np.ndarray, starts: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute the LCS length of each query and its span with a bit-parallel algorithm."""
        unmatched = ~np.zeros(len(starts), np.uint64)
        spans = self.spans[queries]
        for step in range(spans.max(initial=0)):
            active = np.flatnonzero(spans > step)
            query_ids = queries[active]
            state = unmatched[active]
            for column in blocks[starts[active] + step].T:
                hits = state & self.masks[query_ids, self.numbers[column, query_ids]]
                state = (state + hits) | (state - hits)
            unmatched[active] = state
        matched = np.unpackbits((~unmatched).view(np.uint8))
        return matched.reshape(-1, QUERY_WORDS).sum(axis=1, dtype=np.int64)


class PhraseIndex:
    """Index phrases by the sum of their word hashes. Duplicate phrases share an id in `ids`."""

    def __init__(self, phrases: Sequence[np.ndarray]):
        sums = np.array([phrase.sum() for phrase in phrases], np.uint64)
        self.sums, self.ids = np.unique(sums, return_inverse=True)
        self.lengths = {len(phrase) for phrase in phrases}
        self.likely = np.zeros(1 << TERM_BITS, bool)
        self.likely[_extract_term_ids(sums)] = True

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and phrase id of every occurrence."""
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(words, dtype=np.uint64)]
        )
        matches = [np.zeros((2, 0), np.int64)]
        for length in self.lengths:
            sums = prefix_sums[length:] - prefix_sums[:-length]
            positions = np.flatnonzero(self.likely[_extract_term_ids(sums)])
            ids = np.searchsorted(self.sums[:-1], sums[positions])
            matches.append(
                np.stack([positions, ids])[:, self.sums[ids] == sums[positions]]
            )
        positions, ids = np.hstack(matches)
        return positions, ids


def _extract_term_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int32)
