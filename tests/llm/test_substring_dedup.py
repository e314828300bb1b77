import re
from collections import Counter

import pytest

from tallymart.llm.substring_dedup import (
    SuffixIndex,
    remove_repeated_substrings,
    repeated_spans,
    text_pieces,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    replace_random_words,
    prose,
)
from tests.support import Stopped, rows_of, sorted_rows, stop_at_marker


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    def sliding_windows(data: bytes) -> list[bytes]:
        return [data[start : start + length] for start in range(len(data) - length + 1)]

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(window for _, data in encoded for window in sliding_windows(data))
    expected = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data)):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        expected.append(
            (
                doc_id,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
                spans,
            )
        )
    return sorted_rows(expected)


def collect_dedup_results(result_df) -> list[tuple]:
    return sorted_rows(
        (doc_id, retained_bytes, [(span["start"], span["end"]) for span in spans])
        for doc_id, retained_bytes, spans in rows_of(
            result_df.select("doc_id", "kept", "removed")
        )
    )


def test_deduplication_matches_brute_force(spark, rng):
    passage = prose(rng, 80)
    long_text = prose(rng, 9_000)
    at_threshold, too_short = (rng.randbytes(100).hex()[:size] for size in (200, 199))
    texts = [f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(12)]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        too_short,
        too_short,
    ]
    texts += [
        at_threshold[:100],
        at_threshold[100:],
        "a" * 200,
        "b" * 201,
        "ab" * 3_000,
        "\x00" * 300,
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 150),
        prose(rng, 50) * 2,
        "é" * 150 + "è",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(99, prose(rng, 60))] * 2]
    result_df = remove_repeated_substrings(documents(spark, rows))
    assert collect_dedup_results(result_df) == brute_force(rows, 200)
    assert_columns_pass_through(result_df)


@pytest.mark.parametrize("group_limit", [10, 100_000])
def test_splitting_skewed_groups_preserves_all_matches(spark, rng, group_limit):
    def random_text(size: int) -> str:
        return "".join(rng.choices("ab", k=size))

    hot_texts = [
        random_text(rng.randint(0, 9)) + "hot passage in many rows" + random_text(9)
        for _ in range(40)
    ]
    rows = list(
        enumerate(hot_texts + [random_text(rng.randint(0, 120)) for _ in range(80)])
    )
    result_df = remove_repeated_substrings(
        documents(spark, rows), 16, 8, batches=2, group_limit=group_limit
    )
    assert collect_dedup_results(result_df) == brute_force(rows, 16)


def test_index_compacts_equal_size_levels_and_matches_across_batches(
    spark, rng, tmp_path
):
    passage = rng.randbytes(120).hex()
    texts = [f"first {passage}", *(prose(rng, 60) for _ in range(3)), f"{passage} last"]
    level_sizes = []
    for batch_id, text in enumerate(texts):
        pieces_df = text_pieces(documents(spark, [(batch_id, text)]))
        if batch_id == 4:
            with stop_at_marker("manifests"), pytest.raises(Stopped):
                SuffixIndex(spark, str(tmp_path)).add(batch_id, pieces_df)
        index = SuffixIndex(spark, str(tmp_path))
        index.add(batch_id, pieces_df)
        level_sizes.append(list(index.levels.sizes.values()))
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    spans_df = repeated_spans(
        text_pieces(documents(spark, enumerate(texts))), index.matches()
    )
    assert sorted_rows(spans_df.selectExpr("inline(removed)")) == [(0, 240), (6, 246)]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_repeated_substrings(documents(spark, []), batches=2)) == []
