"""The work on suffixes that is done inside tasks.

A *window* is a string of `length` bytes. A *fragment* is a stretch of a text (`text_key`, `start`,
`bytes`) and stands for the windows that lie wholly in it.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallymart.llm import arrays

SAMPLED_SCHEMA = "key binary, n bigint, text_key string, start int, windows int"
SAMPLED_WITH_BYTES_SCHEMA = f"{SAMPLED_SCHEMA}, repeated boolean, bytes binary"
SPANS_SCHEMA = "text_key string, start int, end int"
GRAM_BYTES = 8
MAX_MERGED_WINDOWS = 2048
WINDOWS_PER_SORT = 512


def sample_suffixes(
    batches: Iterable[pa.RecordBatch], length: int, depth: int, with_bytes: bool = False
) -> Iterator[pa.RecordBatch]:
    """Pick from fragments the few suffixes that are enough to find every repeated window.

    Each window picks its minimizer: of its suffixes that have `depth` bytes in it, the one whose
    last eight hash lowest. Equal windows pick equal suffixes, and neighbouring windows mostly the
    same one. A row gives those `depth` bytes as `key` and the `windows` from `start` on that picked
    it. In periodic text neighbours pick equal keys; they share one row, and `n` counts them.

    `with_bytes` adds each row's fragment. Equal ones that meet in a batch are marked as `repeated`,
    and only the first keeps its `bytes`, to stand for them in further comparisons.
    """
    for batch in arrays.slice_batches(batches, "bytes", 1 << 17):
        data, bounds = arrays.flatten_bytes(batch["bytes"])
        counts = np.diff(bounds) - length + 1
        starts = arrays.concat_ranges(bounds[:-1], counts)
        picks = _minimizers(data[depth - GRAM_BYTES :], length - depth + 1)[starts]
        first_windows = arrays.run_offsets(picks)
        firsts = starts[first_windows[:-1]]
        keys = sliding_window_view(data, depth)[picks[first_windows[:-1]]]
        owners = np.searchsorted(bounds, firsts, "right") - 1
        offsets = firsts - bounds[owners]

        differs = (keys[1:] != keys[:-1]).any(axis=1) | (np.diff(owners) != 0)
        differs |= np.diff(offsets // MAX_MERGED_WINDOWS) != 0
        merged = arrays.run_offsets(arrays.lengths_to_offsets(differs))
        rows = merged[:-1]
        windows = np.diff(first_windows[merged])
        columns = {
            "key": arrays.binary_array(keys[rows], np.full(len(rows), depth)),
            "n": np.diff(merged),
            "text_key": batch["text_key"].take(owners[rows]),
            "start": (batch["start"].to_numpy()[owners[rows]] + offsets[rows]).astype(
                np.int32
            ),
            "windows": windows.astype(np.int32),
        }
        if with_bytes:
            sizes = windows + length - 1
            fragments = arrays.binary_array(
                data[arrays.concat_ranges(firsts[rows], sizes)], sizes
            )
            columns["repeated"], seen_before = _flag_duplicate_fragments(fragments)
            columns["bytes"] = pc.if_else(seen_before, None, fragments)
        yield pa.record_batch(columns)


def _minimizers(data: np.ndarray, reach: int) -> np.ndarray:
    """For each position, the leftmost of the `reach` positions from there on that hashes lowest."""
    position_bits = np.uint64(0xFFFFFFFF)
    best = (arrays.sliding_uint64(data) * arrays.GOLDEN) & ~position_bits
    best |= np.arange(len(data), dtype=np.uint64)
    covered = 1
    while covered < reach:
        step = min(covered, reach - covered)
        best = np.minimum(best[:-step], best[step:])
        covered += step
    return (best & position_bits).view(np.int64)


def _flag_duplicate_fragments(fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which fragments have an equal among them, and which an earlier one."""
    kinds = fragments.dictionary_encode().indices.to_numpy()
    return (
        np.bincount(kinds)[kinds] > 1,
        np.diff(np.maximum.accumulate(kinds), prepend=-1) == 0,
    )


def repeated_windows(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """The spans of the windows that occur twice among fragments sorted by `group`.

    Equal fragments are repeated throughout. The groups that hold others get a full suffix array, a
    few at a time, ordered by the first `length` bytes, in which equal windows are neighbours. Bytes
    are compared, never hashes.
    """
    for batch, groups in arrays.rebatch_by_group(batches, "group"):
        data, bounds = arrays.flatten_bytes(batch["bytes"])
        counts = np.diff(bounds) - length + 1
        windows = sliding_window_view(data, length)
        repeated = np.zeros(len(data), bool)
        twice, seen_before = _flag_duplicate_fragments(batch["bytes"])
        repeated[arrays.concat_ranges(bounds[:-1][twice], counts[twice])] = True
        settled = np.repeat(
            np.logical_and.reduceat(twice, groups[:-1]), np.diff(groups)
        )
        counts[settled | seen_before] = 0
        for first, last in arrays.chunk_by_weight(
            np.add.reduceat(counts, groups[:-1]), WINDOWS_PER_SORT
        ):
            members = slice(groups[first], groups[last])
            starts = arrays.concat_ranges(bounds[members], counts[members])
            prefixes = windows[starts].view(f"S{length}").ravel()
            order = np.argsort(prefixes)
            suffix_array = starts[order]
            ordered = prefixes[order]
            same = np.flatnonzero(ordered[1:] == ordered[:-1])
            repeated[suffix_array[same]] = repeated[suffix_array[same + 1]] = True

        edges = np.flatnonzero(np.diff(repeated, prepend=False))
        owners = np.searchsorted(bounds, edges[::2], "right") - 1
        shift = batch["start"].to_numpy()[owners] - bounds[owners]
        yield pa.record_batch(
            {
                "text_key": batch["text_key"].take(owners),
                "start": (edges[::2] + shift).astype(np.int32),
                "end": (edges[1::2] + shift + length - 1).astype(np.int32),
            }
        )


def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without its spans, which are sorted and disjoint. Null where it has none."""

    def rest(text: bytes, removed: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in removed)]
        ends = [*(span["start"] for span in removed), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [rest(text, cuts) if cuts else None for text, cuts in pairs], pa.binary()
    )
