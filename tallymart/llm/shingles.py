"""Word n-gram shingles, as exact sets and as MinHash sketches.

Texts are lowercased and split on whitespace. A text with fewer than n words produces a single
shingle of all its words, so all texts with no words have the same set.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallymart.llm import arrays
from tallymart.llm.expressions import WHITE_SPACE

SKETCH_SIZE = 128


def add_sets(batches: Iterable[pa.RecordBatch], ngram: int) -> Iterator[pa.RecordBatch]:
    """Replace the `text` column with `shingles`, its distinct 64-bit shingle hashes."""
    for batch in arrays.slice_batches(batches, "text"):
        hashes, offsets = _hash_shingles(batch["text"], ngram)
        sets = [np.unique(hashes[start:end]) for start, end in pairwise(offsets)]
        shingles = arrays.list_array(
            np.concatenate(sets).view(np.int64),
            arrays.lengths_to_offsets(list(map(len, sets))),
        )
        yield batch.drop_columns("text").append_column("shingles", shingles)


def add_sketches(
    batches: Iterable[pa.RecordBatch], ngram: int
) -> Iterator[pa.RecordBatch]:
    """Replace the `text` column with `sketch`, a 128-permutation MinHash with 16 bits per value.

    The probability that two sketches match at a position is the Jaccard similarity of their sets.
    """
    multipliers = (
        arrays.mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    for batch in arrays.slice_batches(batches, "text"):
        hashes, offsets = _hash_shingles(batch["text"], ngram)
        hashes32 = hashes.astype(np.uint32)
        minhashes = [
            np.minimum.reduceat(hashes32 * factor, offsets[:-1])
            for factor in multipliers
        ]
        values = np.stack(minhashes, axis=1).astype(np.int16).ravel()
        sketches = arrays.list_array(values, np.arange(len(batch) + 1) * SKETCH_SIZE)
        yield batch.drop_columns("text").append_column("sketch", sketches)


def _hash_shingles(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of n-gram hashes, including duplicates, and per-text offsets into it."""
    word_hashes, offsets = arrays.hash_words(texts, WHITE_SPACE.encode())
    word_counts = np.diff(offsets)
    # Zero-pad each text so that n-grams do not cross into the next one.
    starts = offsets[:-1] + ngram * np.arange(len(texts))
    padded = np.zeros(len(word_hashes) + ngram * len(texts), np.uint64)
    padded[arrays.concat_ranges(starts, word_counts)] = word_hashes
    hashes = np.ones(len(padded) - ngram + 1, np.uint64)
    for position in range(ngram):
        hashes = arrays.mix64(hashes + padded[position : position + len(hashes)])
    counts = np.maximum(word_counts - ngram + 1, 1)
    return hashes[arrays.concat_ranges(starts, counts)], arrays.lengths_to_offsets(
        counts
    )
