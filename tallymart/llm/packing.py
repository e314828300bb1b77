"""Pack tokenized documents into training sequences of several context sizes.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Documents are hash-partitioned into
pools of bounded size, so every pool follows the length distribution of the corpus. Each pool is
packed by a single task.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallymart.llm import arrays
from tallymart.llm.corpus import or_empty
from tallymart.llm.tokens import BatchEncoder, read_tokenizer

CONTEXT_TIERS = (512, 1024, 2048, 4096)
TOKEN_ID_DTYPE = np.dtype("<u4")
TEXT_BYTES_PER_BATCH = 32 << 20
# Number of low bits in a sequence or step id that hold its index within the partition.
NUMBER_BITS = 32
CHUNK_SCHEMA = "start bigint, doc_tokens bigint, ids binary"
PLACEMENT_SCHEMA = (
    "length bigint, sequence_id bigint, offset bigint, context int, step_id bigint"
)


class Piece(NamedTuple):
    """A slice of `length` token ids at offset `start` in the pool's chunk with index `chunk`."""

    length: int
    chunk: int
    start: int


class PackedSequence(NamedTuple):
    """A training sequence: the context size of its tier and its ordered pieces."""

    context: int
    pieces: list[Piece]

    @property
    def cost(self) -> int:
        """The attention cost when tokens attend only within their own piece."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    end_id: int = 2,
    tiers: Sequence[int] = CONTEXT_TIERS,
    step_tokens: int = 32_768,
    pool_tokens: int = 8 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece.

    Every token belongs to exactly one piece. A document is its token ids followed by `end_id`; a
    null or empty text yields only `end_id`, and duplicate rows are packed separately. The output
    columns are `doc_id`; `start`, the token offset in the document; `doc_tokens`; `ids`, encoded as
    little-endian uint32; `length`; `sequence_id` and the `offset` in that sequence; `context`, the
    sequence's tier; and `step_id`. Other columns are dropped.

    Every sequence fills its context exactly, except at most one per pool of about `pool_tokens`.
    A step holds up to `step_tokens` in sequences of the same tier and similar attention cost, to
    balance the load across devices. Token ids are shuffled once; texts are never shuffled.
    """
    tiers = sorted(tiers)
    texts = docs.select("doc_id", or_empty().alias("text"))
    doc_id_ddl = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"
    # A token is rarely shorter than two bytes. An oversized partition is split into several pools.
    text_bytes = texts.agg(F.sum(octet_length("text") + 2)).first()[0] or 1
    definition = read_tokenizer(tokenizer_path)
    tokenize = partial(
        _tokenize_and_chunk, definition=definition, end_id=end_id, size=tiers[-1]
    )
    pack = partial(
        _pack_partition, tiers=tiers, step_tokens=step_tokens, pool_tokens=pool_tokens
    )
    return (
        texts.mapInArrow(tokenize, f"{doc_id_ddl}, {CHUNK_SCHEMA}")
        .withColumn("draw", xxhash64("ids", "doc_id", "start"))
        .repartition(math.ceil(text_bytes / 2 / pool_tokens), "draw")
        .sortWithinPartitions("draw", "doc_id", "start", "doc_tokens")
        .withColumn("partition", spark_partition_id())
        .mapInArrow(pack, f"{doc_id_ddl}, {CHUNK_SCHEMA}, {PLACEMENT_SCHEMA}")
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with `ids` padded to the context size and piece `lengths`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        pieces.groupBy("step_id", "sequence_id", "context")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn(
            "ids", rpad(token_ids, col("context") * TOKEN_ID_DTYPE.itemsize, padding)
        )
        .withColumn("lengths", col("pieces.length"))
        .drop("pieces")
    )


def pack_tiers(lengths: Iterable[int], tiers: Sequence[int]) -> list[PackedSequence]:
    """Assign each chunk to the smallest tier that fits it, then pack the tiers longest first.

    A sequence starts with its tier's longest chunk. The remaining space is filled greedily with the
    longest chunks that fit, from the same tier and then from shorter ones. If none fits, the
    shortest chunk is split.
    """
    queues: list[list[Piece]] = [[] for _ in tiers]

    def enqueue(piece: Piece) -> None:
        insort(queues[bisect_left(tiers, piece.length)], piece)

    def pop_best_fit(remaining: int) -> Piece:
        for queue in reversed(queues):
            if n_fitting := bisect_right(queue, (remaining, math.inf)):
                return queue.pop(n_fitting - 1)
        shortest = next(filter(None, queues)).pop(0)
        enqueue(
            Piece(
                shortest.length - remaining, shortest.chunk, shortest.start + remaining
            )
        )
        return shortest._replace(length=remaining)

    for piece in sorted(
        Piece(length, chunk, 0) for chunk, length in enumerate(lengths)
    ):
        enqueue(piece)
    sequences = []
    for context, queue in reversed(list(zip(tiers, queues))):
        while queue:
            pieces, remaining = [], context
            while remaining and any(queues):
                pieces.append(pop_best_fit(remaining))
                remaining -= pieces[-1].length
            sequences.append(PackedSequence(context, pieces))
    return sequences


def group_steps(
    sequences: Iterable[PackedSequence], step_tokens: int
) -> Iterator[list[PackedSequence]]:
    """Sort each tier by attention cost and batch it into training steps of up to `step_tokens`."""
    ordered = sorted(sequences, key=lambda sequence: (sequence.context, sequence.cost))
    for context, group in groupby(ordered, key=lambda sequence: sequence.context):
        tier, size = list(group), max(step_tokens // context, 1)
        yield from (tier[start : start + size] for start in range(0, len(tier), size))


def _tokenize_and_chunk(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them into chunks that fit the longest tier."""
    encode = BatchEncoder(definition)
    end_token = np.array([end_id], TOKEN_ID_DTYPE)
    for batch in arrays.slice_batches(batches, "text", TEXT_BYTES_PER_BATCH):
        encoded = encode(batch["text"])
        for sub_batch in arrays.slice_batches([batch], "text"):
            token_ids = [
                np.concatenate([next(encoded), end_token])
                for _ in range(len(sub_batch))
            ]
            token_counts = np.array(list(map(len, token_ids)))
            chunk_counts = -(-token_counts // size)
            doc_indexes = np.repeat(np.arange(len(sub_batch)), chunk_counts)
            starts = arrays.concat_ranges(0, chunk_counts) * size
            byte_lengths = (
                np.minimum(token_counts[doc_indexes] - starts, size)
                * TOKEN_ID_DTYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"].take(doc_indexes),
                    "start": starts,
                    "doc_tokens": token_counts[doc_indexes],
                    "ids": arrays.binary_array(
                        np.concatenate(token_ids, dtype=TOKEN_ID_DTYPE), byte_lengths
                    ),
                }
            )


def _pool_chunks(
    batches: Iterable[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Buffer chunks into pools of about `pool_tokens`, counting a fixed overhead per row."""
    buffer = []
    remaining_bytes = pool_tokens * TOKEN_ID_DTYPE.itemsize
    for batch in arrays.slice_batches(
        batches, "ids", min(remaining_bytes, arrays.SLICE_BYTES)
    ):
        buffer.append(batch)
        remaining_bytes -= batch["ids"].nbytes + arrays.ROW_BYTES * len(batch)
        if remaining_bytes <= 0:
            yield pa.concat_batches(buffer)
            buffer = []
            remaining_bytes = pool_tokens * TOKEN_ID_DTYPE.itemsize
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_partition(
    batches: Iterable[pa.RecordBatch],
    tiers: Sequence[int],
    step_tokens: int,
    pool_tokens: int,
) -> Iterator[pa.RecordBatch]:
    sequence_number = step_number = 0
    for pool in _pool_chunks(batches, pool_tokens):
        data, chunk_offsets = arrays.flatten_bytes(pool["ids"])
        base_id = pool["partition"][0].as_py() << NUMBER_BITS
        placements = []
        sequences = pack_tiers(
            (np.diff(chunk_offsets) // TOKEN_ID_DTYPE.itemsize).tolist(), tiers
        )
        for step in group_steps(sequences, step_tokens):
            for context, pieces in step:
                offset = 0
                for piece in pieces:
                    placements.append(
                        (*piece, sequence_number, offset, context, step_number)
                    )
                    offset += piece.length
                sequence_number += 1
            step_number += 1
        length, chunk, start, sequence, offset, context, step = np.array(
            placements
        ).T.copy()
        byte_starts, byte_lengths = (
            chunk_offsets[chunk] + start * TOKEN_ID_DTYPE.itemsize,
            length * TOKEN_ID_DTYPE.itemsize,
        )
        ids = np.concatenate(
            [
                data[pos : pos + n_bytes]
                for pos, n_bytes in zip(byte_starts, byte_lengths)
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": pool["doc_id"].take(chunk),
                "start": pool["start"].to_numpy()[chunk] + start,
                "doc_tokens": pool["doc_tokens"].take(chunk),
                "ids": arrays.binary_array(ids, byte_lengths),
                "length": length,
                "sequence_id": base_id + sequence,
                "offset": offset,
                "context": context.astype(np.int32),
                "step_id": base_id + step,
            }
        )
