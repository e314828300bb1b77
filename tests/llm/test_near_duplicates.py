from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tallymart.llm.chosen_path import PathPlan
from tallymart.llm.near_duplicates import drop_near_duplicates, jaccard_join
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    WORDS,
    assert_columns_pass_through,
    documents,
    replace_random_words,
    prose,
)
from tests.support import rows_of, sorted_rows


def brute_force(rows: list[tuple]) -> list[tuple]:
    tokenized = [(text or "").lower().encode().split() for _, text in rows]
    shingles = [
        {tuple(doc[i : i + 5]) for i in range(max(len(doc) - 4, 1))}
        for doc in tokenized
    ]
    link_counts = Counter()
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if Fraction(
            len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])
        ) >= Fraction(4, 5):
            link_counts.update((a, b))
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    cluster_doc_ids = [
        {rows[member][0] for member in members} - {None} for members in clusters
    ]
    return sorted_rows(
        (
            doc_id,
            min(cluster_doc_ids[i], default=None),
            len(clusters[i]),
            link_counts[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    )


def collect_clusters(df) -> list[tuple]:
    return sorted_rows(df.select("doc_id", "class_id", "class_size", "n_links"))


@pytest.mark.parametrize("bucket_limit", [2, 512])
def test_clusters_and_link_counts_match_brute_force(spark, rng, bucket_limit):
    base_text = prose(rng, 200)
    template = prose(rng, 70)
    long_text = prose(rng, 4_000)
    chain = [prose(rng, 150)]
    for _ in range(8):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(70)
    ] + [base_text.upper(), *chain]
    texts += [f"{template} {prose(rng, 30)}" for _ in range(40)]
    texts += [f"{text} more" for text in texts[-5:]] + [
        long_text,
        replace_random_words(rng, long_text, 60),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = jaccard_join(documents(spark, rows), bucket_limit=bucket_limit)
    assert collect_clusters(result) == brute_force(rows)
    assert_columns_pass_through(result)
    deduped = drop_near_duplicates(
        documents(spark, enumerate(texts)), bucket_limit=bucket_limit
    )
    representative_ids = {
        (class_id,) for _, class_id, *_ in brute_force(list(enumerate(texts)))
    }
    assert sorted_rows(deduped.select("doc_id")) == sorted(representative_ids)


def test_links_pairs_at_threshold_but_not_below(spark, rng):
    rows = []
    for pair in range(1_000):
        words = rng.sample(WORDS, 104)
        prefix_length = 84 if pair % 2 else 83
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[:prefix_length])),
        ]
    linked = {
        doc_id // 2
        for doc_id, *_, n in collect_clusters(jaccard_join(documents(spark, rows)))
        if n
    }
    assert all(pair % 2 for pair in linked) and len(linked) >= 0.99 * 500


def test_runs_repeat_until_target_recall_is_met_at_observed_depth():
    plan = PathPlan(0.8, 0.999)
    assert (plan.tokens, plan.forks) == (3, 2)
    initial_runs = plan.runs_needed([])
    assert plan.runs_needed([1] * initial_runs) == 0
    extra_runs = plan.runs_needed([5] * initial_runs)
    assert plan.recall_after([5] * (initial_runs + extra_runs - 1)) < 0.999
    assert plan.recall_after([5] * (initial_runs + extra_runs)) >= 0.999


def test_keeps_one_row_per_cluster(spark, rng):
    text = prose(rng, 200)
    other_text = prose(rng, 200)
    rows = [
        (None, text),
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (5, other_text),
    ]
    deduped = drop_near_duplicates(documents(spark, rows))
    assert sorted_rows(deduped.select("doc_id", "text")) == [
        (3, f"{text} more"),
        (5, other_text),
    ]
    assert_columns_pass_through(deduped)


def test_empty_input_returns_no_rows(spark):
    assert rows_of(jaccard_join(documents(spark, []))) == []
