import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymart.llm.decontamination import (
    LeakCriteria,
    _verify_candidate,
    _iter_queries,
    _find_leaks_in_batches,
    lcs_length,
    drop_contaminated,
    flag_contaminated,
)
from tallymart.llm.randomised_svd import SPARSE_ROW_SCHEMA, right_singular_vectors
from tallymart.llm.word_search import word_hashes
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    WORDS,
    assert_columns_pass_through,
    documents,
    replace_random_words,
    prose,
)
from tests.support import make_df, rows_of, sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def find_contaminated_docs(
    docs, benchmark, criteria: LeakCriteria = LeakCriteria()
) -> dict[int, int]:
    flagged = flag_contaminated(docs, benchmark, criteria).where("contaminated")
    return dict(rows_of(flagged.select("doc_id", "item_id")))


def hidden(rng, passage: str) -> str:
    return (
        f"{prose(rng, rng.randint(0, 90))} {passage} {prose(rng, rng.randint(0, 90))}"
    )


def make_paraphrase(rng, text: str, keep_fraction: float) -> str:
    """Build a synthetic paraphrase that keeps only the most common `keep_fraction` of the words."""
    words = text.split()
    indices_by_length = sorted(range(len(words)), key=lambda i: len(words[i]))
    for i in indices_by_length[math.ceil(keep_fraction * len(words)) :]:
        words[i] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


@given(*[st.lists(st.integers(0, 3), max_size=70)] * 2)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1 if word == right_word else max(row[j], prev_row[j + 1])
            )
    position_masks = {
        w: sum(1 << i for i, word in enumerate(left) if word == w) for w in left
    }
    assert lcs_length(position_masks, len(left), right) == row[-1]


def test_distributed_svd_finds_top_singular_vectors(spark):
    randn = np.random.default_rng(1).standard_normal
    matrix = randn((300, 3)) * [9, 5, 2] @ randn((3, 40)) + randn((300, 40)) / 100
    df = make_df(
        spark, [(list(range(40)), row) for row in matrix.tolist()], SPARSE_ROW_SCHEMA
    )
    vectors = right_singular_vectors(df.repartition(3), 40, 3)
    assert np.abs(np.linalg.svd(matrix)[2][:3] @ vectors) == pytest.approx(
        np.eye(3), abs=1e-3
    )


def test_detects_quotes_and_keeps_clean_documents(spark, rng):
    items = [prose(rng, size) for size in (7, 15, 40, 64, 65, 400)]
    texts = [hidden(rng, item) for item in items]
    texts += [
        items[1].upper().replace(" ", ",\n“"),
        " ".join(items[5].split()[100:230]),
    ]
    texts += [f"{prose(rng, 40_000)} {items[2]}"]
    texts += [
        " ".join(rng.sample(items[3].split(), 64)),
        *(prose(rng, 200) for _ in range(100)),
    ]
    docs = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    edge_case_items = [
        (7, None),
        (8, ""),
        (9, "the of"),
        (None, prose(rng, 20)),
        (2, items[2]),
    ]
    benchmark = make_df(spark, [*enumerate(items), *edge_case_items], ITEMS_SCHEMA)
    assert find_contaminated_docs(docs, benchmark) == dict(
        enumerate([0, 1, 2, 3, 4, 5, 1, 5, 2])
    )
    clean_docs = drop_contaminated(docs, benchmark)
    expected = [*list(enumerate(texts))[9:], *EDGE_CASE_ROWS]
    assert sorted_rows(clean_docs.select("doc_id", "text")) == sorted_rows(expected)
    assert_columns_pass_through(clean_docs)


def test_paraphrase_recall_when_items_span_multiple_vector_spaces(spark, rng):
    """Each injected passage keeps 75% of its item, so an all-pairs search would flag every one."""
    items = [prose(rng, rng.randint(16, 60)) for _ in range(1_200)]
    texts = [
        hidden(rng, replace_random_words(rng, item, len(item.split()) // 4))
        for item in items
    ]
    texts += [prose(rng, 150) for _ in range(300)]
    matches = find_contaminated_docs(
        documents(spark, enumerate(texts)),
        make_df(spark, enumerate(items), ITEMS_SCHEMA),
    )
    assert all(doc_id == item_id for doc_id, item_id in matches.items())
    assert len(matches) >= 0.97 * len(items)


def test_flags_loose_paraphrase_only_when_answer_is_present(spark, rng):
    question = " ".join(rng.sample(WORDS, 24))
    answer = "forty two"
    paraphrase = replace_random_words(rng, question, 12)
    docs = documents(
        spark, [(1, f"{paraphrase}? Forty-two."), (2, f"{paraphrase}? Nobody knows.")]
    )
    assert find_contaminated_docs(
        docs, make_df(spark, [(5, question, answer)], f"{ITEMS_SCHEMA}, answer string")
    ) == {1: 5}


@pytest.mark.parametrize(("share", "ending"), [(0.6, ""), (0.4, "forty two")])
def test_detects_all_paraphrases_that_keep_only_common_words(spark, rng, share, ending):
    items = [(n, prose(rng, rng.randint(16, 60)), "forty two") for n in range(100)]
    texts = [
        hidden(rng, f"{make_paraphrase(rng, text, share)} {ending}")
        for _, text, _ in items
    ]
    benchmark = make_df(spark, items, f"{ITEMS_SCHEMA}, answer string")
    assert set(
        find_contaminated_docs(documents(spark, enumerate(texts)), benchmark)
    ) == set(range(100))


def test_leak_search_matches_brute_force(spark, rng):
    items = [(n, prose(rng, rng.randint(6, 90)), prose(rng, n % 8)) for n in range(16)]
    texts = ["", "the"]
    for _, text, answer in items * 8:
        paraphrase = make_paraphrase(rng, text, rng.choice([0.35, 0.4, 0.55, 0.6, 1]))
        texts.append(
            hidden(rng, f"{paraphrase} {prose(rng, rng.randint(0, 60))} {answer}")
        )
        texts.append(hidden(rng, " ".join(text.split()[rng.randint(0, 20) :][:13])))
    criteria = LeakCriteria()
    queries = list(
        _iter_queries(make_df(spark, items, f"{ITEMS_SCHEMA}, answer string"), criteria)
    )
    hashes, offsets = word_hashes(pa.array(texts))
    expected = {
        (row_key, query.item_id, *evidence)
        for row_key, doc_hashes in enumerate(np.split(hashes, offsets[1:-1]))
        for query in queries
        for start in range(0, max(len(doc_hashes) - 16, 1), 16)
        if (evidence := _verify_candidate(query, doc_hashes, start, criteria))
    }
    batch = pa.record_batch({"row_key": list(range(len(texts))), "text": texts})
    (leaks,) = _find_leaks_in_batches([batch], queries, criteria)
    assert {tuple(row.values()) for row in leaks.to_pylist()} == expected


def test_detects_quotes_and_paraphrases_spanning_middle_of_long_item(spark, rng):
    words = rng.sample(WORDS, 128)
    paraphrase = ["other" if i % 4 == 0 else words[i] for i in range(34, 94)]
    texts = [hidden(rng, " ".join(passage)) for passage in (words[34:94], paraphrase)]
    benchmark = make_df(spark, [(5, " ".join(words))], ITEMS_SCHEMA)
    assert find_contaminated_docs(documents(spark, enumerate(texts)), benchmark) == {
        0: 5,
        1: 5,
    }


def test_flags_13_gram_overlap_at_any_item_offset(spark):
    items = {size: [f"w{size}x{i}" for i in range(size)] for size in (59, 65, 128, 203)}
    quotes = [
        (n, words[i : i + 13]) for n, words in items.items() for i in range(n - 12)
    ]
    rows = [(doc_id, " ".join(quote)) for doc_id, (_, quote) in enumerate(quotes)]
    docs = documents(spark, [*rows, (-1, " ".join(items[59][:12]))])
    benchmark = make_df(
        spark, [(n, " ".join(words)) for n, words in items.items()], ITEMS_SCHEMA
    )
    assert find_contaminated_docs(docs, benchmark) == {
        doc_id: n for doc_id, (n, _) in enumerate(quotes)
    }


def test_empty_corpus_or_benchmark_flags_nothing(spark, rng):
    assert (
        find_contaminated_docs(
            documents(spark, []), make_df(spark, [(1, prose(rng, 20))], ITEMS_SCHEMA)
        )
        == {}
    )
    assert (
        find_contaminated_docs(
            documents(spark, EDGE_CASE_ROWS), make_df(spark, [], ITEMS_SCHEMA)
        )
        == {}
    )
