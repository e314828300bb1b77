import string
from collections import Counter

import pytest

from tallymart.llm.line_dedup import (
    LineIndex,
    drop_lines,
    hash_lines,
    remove_common_lines,
)
from tallymart.llm.queries import common_line_removal
from tallymart.plans.catalog import load_reference_sql
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    prose,
)
from tests.support import (
    Stopped,
    assert_same,
    rows_of,
    run_sql,
    sorted_rows,
    stop_at_marker,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows: list[tuple], min_docs: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_MAP)

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    counts = Counter(
        key for _, lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    return [
        (
            doc_id,
            "\n".join(line for line in lines if counts[normalize(line)] < min_docs),
            len(lines),
        )
        for doc_id, lines in doc_lines
    ]


@pytest.mark.parametrize(("min_docs", "batches"), [(2, 1), (10, 5)])
def test_matches_brute_force_regardless_of_batching(spark, rng, min_docs, batches):
    shared_lines = [
        "Menu",
        " MENU\r",
        "\x0bmenu\x0c",
        "Éa",
        "éa",
        "\xa0menu",
        "",
        " ",
        prose(rng, 3),
    ]
    texts = [
        "\n".join([prose(rng, 5), *rng.choices(shared_lines, k=2)]) for _ in range(45)
    ]
    texts += ["nine\nten"] * 9 + ["TEN", "alone\n" * 50_000]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = remove_common_lines(documents(spark, rows), min_docs, batches=batches)
    actual = sorted_rows(result.select("doc_id", "text", "n_lines"))
    assert actual == sorted_rows(brute_force(rows, min_docs))
    assert_columns_pass_through(result)


def test_runs_are_compacted_by_level_and_common_lines_are_not_recounted(
    spark, tmp_path
):
    run_sizes = []
    for batch_id in range(7):
        index = LineIndex(spark, str(tmp_path), min_docs=2, fanout=2)
        docs = documents(spark, [(batch_id, f"footer\nline {batch_id}")])
        index.add(batch_id, hash_lines(docs))
        run_sizes.append(list(index.runs.sizes.values()))
    assert run_sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2], [4, 2, 1]]
    assert sorted(n for _, n in rows_of(index.runs.merged())) == [1] * 7 + [2]
    assert len(index.runs.superseded()) == 7
    cleaned = drop_lines(docs, index.common_lines(hash_lines(docs)))
    assert rows_of(cleaned.select("text", "dropped_lines")) == [("line 6", [0])]


def test_interrupted_batch_can_be_retried_and_duplicate_batch_is_rejected(
    spark, tmp_path
):
    lines = hash_lines(documents(spark, [(1, "a line")]))
    with stop_at_marker("manifests/1"), pytest.raises(Stopped):
        LineIndex(spark, str(tmp_path)).add(0, lines)
    index = LineIndex(spark, str(tmp_path))
    index.add(0, lines)
    with pytest.raises(ValueError, match="expects batch 1"):
        index.add(0, lines)
    assert rows_of(index.runs.merged().select("n")) == [(1,)]


def test_two_runs_merge_without_a_shuffle(spark, tmp_path, capsys):
    index = LineIndex(spark, str(tmp_path))
    for batch_id in range(2):
        index.add(batch_id, hash_lines(documents(spark, [(batch_id, "a line")])))
    index.runs.merged().explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_common_lines(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, medium):
    assert_same(
        common_line_removal(spark, medium),
        run_sql(load_reference_sql(common_line_removal), medium),
    )
