"""NumPy and Arrow helpers for the batches that tasks work on."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
SLICE_BYTES = 1 << 19
ROW_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where segments of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The positions `start, start + 1, ...` of every segment, one segment after another."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Start and end of consecutive chunks that each weigh `limit` plus one item at most."""
    return pairwise(run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist())


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the bytes in one column, so that work arrays stay small."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        for start, end in chunk_by_weight(sizes, max_bytes):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches sorted by `key` so that no group is split. Gives each with its group bounds."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*held, batch])
        bounds = run_offsets(batch[key].to_numpy(zero_copy_only=False))
        held = [batch.slice(bounds[-2])]
        if bounds[-2]:
            yield batch.slice(0, bounds[-2]), bounds[:-1]
    for batch in held:
        yield batch, np.array([0, len(batch)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end, and each string's bounds among them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`: consecutive strings of the given lengths in bytes."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """One list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """At every position, the eight bytes from there on as a little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased word of some texts, and each text's bounds among them."""
    blank, nothing = (pa.scalar(value, pa.large_string()) for value in (" ", ""))
    lowered = pc.utf8_lower(texts.cast(pa.large_string()))
    data, bounds = flatten_bytes(pc.binary_join_element_wise(lowered, nothing, blank))
    in_word = np.isin(np.arange(256), list(separators), invert=True).take(data)
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]

    limbs = (lengths + 7) >> 3
    skipped = concat_ranges(0, limbs) << 3
    left = np.repeat(lengths, limbs) - skipped
    spare_bits = (np.maximum(8 - left, 0) << 3).view(np.uint64)
    content = sliding_uint64(data)[np.repeat(starts, limbs) + skipped] << spare_bits
    hashes = np.add.reduceat(
        mix64(content + left.view(np.uint64) * GOLDEN), lengths_to_offsets(limbs)[:-1]
    )
    return hashes, np.searchsorted(starts, bounds)


def component_roots(
    count: int, linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """For each node of a small graph, the first node of its component.

    `linked(node, others)` tells which of `others` are the node's neighbours. It is never asked
    about nodes that are already placed, so a clique costs one call.
    """
    roots = np.arange(count)
    unplaced = np.arange(count)
    while len(unplaced) > 1:
        root, unplaced = unplaced[0], unplaced[1:]
        frontier = [root]
        while frontier and len(unplaced):
            found = linked(frontier.pop(), unplaced)
            roots[unplaced[found]] = root
            frontier.extend(unplaced[found])
            unplaced = unplaced[~found]
    return roots
