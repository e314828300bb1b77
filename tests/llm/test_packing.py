import os
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymart.llm.packing import (
    assemble_sequences,
    group_steps,
    pack_documents,
    pack_tiers,
)
from tallymart.llm.tokens import BatchEncoder, read_tokenizer
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose
from tests.support import rows_of, sorted_rows


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_batch_encoder_matches_tokenizer(rng, name, by_word):
    fragments = [
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "́",
        "e",
        "İ",
        "Σ",
        "'s",
        "ﬁ",
    ]
    fragments += ["<|endoftext|>", "12", "😀", "Word", ".", "\x00", " ", "̈́", "한", "ᅡ"]
    fragments += ["I", "J\u030c", ", ", "'S", "<|EndOfText|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(2_000)
    ]
    encoder = BatchEncoder(read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{name}.json"))
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    batches = [pa.array(texts[start : start + 2]) for start in range(0, len(texts), 2)]
    assert [ids.tolist() for batch in batches for ids in encoder(batch)] == [
        e.ids for e in expected
    ]
    assert encoder.word_by_word == by_word


@given(st.lists(st.integers(1, 16), max_size=60))
def test_pack_tiers_fills_sequences_and_places_each_token_once(lengths):
    sequences = pack_tiers(lengths, (4, 8, 16))
    pieces = [piece for sequence in sequences for piece in sequence.pieces]
    packed_tokens = [(p.chunk, p.start + i) for p in pieces for i in range(p.length)]
    assert sorted(packed_tokens) == [
        (n, i) for n, length in enumerate(lengths) for i in range(length)
    ]
    gaps = [
        context - sum(piece.length for piece in seq_pieces)
        for context, seq_pieces in sequences
    ]
    assert not any(gaps[:-1]) and all(gap >= 0 for gap in gaps)


def test_pack_tiers_fills_long_contexts_from_shorter_tiers_before_splitting():
    sequences = pack_tiers([11, 5, 6, 2, 4], (4, 8, 16))
    layouts = [
        (context, [piece.length for piece in pieces]) for context, pieces in sequences
    ]
    assert layouts == [(16, [11, 5]), (8, [6, 2]), (4, [4])]


def test_each_step_has_one_context_length_and_balanced_cost(rng):
    sequences = pack_tiers([rng.randint(1, 1_024) for _ in range(4_000)], (256, 1_024))
    steps = list(group_steps(sequences, 8_192))
    assert all(len({s.context for s in step}) == 1 for step in steps)
    assert all(sum(s.context for s in step) <= 8_192 for step in steps)
    effective_cost = sum(len(step) * max(s.cost for s in step) for step in steps)
    assert effective_cost < 1.01 * sum(sequence.cost for sequence in sequences)


@pytest.mark.parametrize("pool_tokens", [30_000, 1 << 23])
def test_packing_preserves_all_tokens_and_builds_contiguous_sequences(
    spark, rng, pool_tokens
):
    texts = [prose(rng, int(rng.lognormvariate(5, 1))) for _ in range(200)]
    rows = [
        *enumerate([*texts, prose(rng, 20_000), "a " * 4_095, "a " * 4_096]),
        *EDGE_CASE_ROWS,
    ]
    pieces_df = pack_documents(documents(spark, rows), pool_tokens=pool_tokens).cache()

    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = []
    actual = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected += [(doc_id, len(ids), *token) for token in enumerate(ids)]
    pieces_by_sequence = defaultdict(list)
    for piece in pieces_df.orderBy("offset").collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual += [
            (piece.doc_id, piece.doc_tokens, *t) for t in enumerate(ids, piece.start)
        ]
        pieces_by_sequence[piece.sequence_id].append(piece)
    assert sorted_rows(actual) == sorted_rows(expected)

    sequences = assemble_sequences(pieces_df, pad_id=1).collect()
    pieces_df.unpersist()
    for sequence in sequences:
        seq_pieces = pieces_by_sequence[sequence.sequence_id]
        assert [piece.offset for piece in seq_pieces] == [
            0,
            *accumulate(sequence.lengths[:-1]),
        ]
        padding = b"\1\0\0\0" * (sequence.context - sum(sequence.lengths))
        assert sequence.ids == b"".join(piece.ids for piece in seq_pieces) + padding
    assert {sequence.context for sequence in sequences} == {512, 1_024, 2_048, 4_096}
    assert sum(sequence.context for sequence in sequences) < 1.02 * len(expected)


def test_empty_input_returns_no_rows(spark):
    assert rows_of(pack_documents(documents(spark, []))) == []
