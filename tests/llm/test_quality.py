import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallymart.llm.quality import (
    assess_quality,
    jensen_shannon_distance,
    learn_references,
)
from tests.llm.texts import (
    GERMAN_STOPWORDS,
    EDGE_CASE_ROWS,
    WORDS,
    assert_columns_pass_through,
    documents,
    prose,
)
from tests.support import make_df, rows_of, sorted_rows

METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_brute_force(spark, rng):
    fragments = [
        "a",
        "b",
        "A",
        "😀",
        "#",
        "<|>",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x0c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(60)]
    texts += [" ".join(WORDS[:count]) for count in (49, 50)]
    texts += [" ".join(WORDS[:count] + WORDS[:25]) for count in (74, 75)]
    texts += [prose(rng, 30_000) * 2, "x\n" * 30_000]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = assess_quality(documents(spark, rows).withColumn("Kept", lit("old")))
    expected = [(doc_id, *brute_force(text or "")) for doc_id, text in rows]
    assert sorted_rows(result_df.select("doc_id", *METRIC_COLUMNS)) == sorted_rows(
        expected
    )
    assert (
        result_df.where("kept and base_failed").isEmpty()
        and "Kept" not in result_df.columns
    )
    assert_columns_pass_through(result_df)


@pytest.mark.parametrize(
    ("one", "other", "distance"),
    [
        ([0.5, 0.5], [0.5, 0.5], 0),
        ([1.0, 0.0], [0.0, 1.0], 1),
        ([1.0, 0.0], [0.5, 0.5], 0.557923),
    ],
)
def test_jensen_shannon_distance(spark, one, other, distance):
    result_df = spark.range(1).select(jensen_shannon_distance(lit(one), lit(other)))
    assert result_df.first()[0] == pytest.approx(distance)


def test_rejects_low_quality_text_and_keeps_prose_for_any_language_label(spark, rng):
    clean_rows = [("en", prose(rng, 300)) for _ in range(15)]
    clean_rows += [("de", prose(rng, 300, GERMAN_STOPWORDS)) for _ in range(15)]
    clean_rows += [
        (lang, prose(rng, 900, GERMAN_STOPWORDS)) for lang in ("en", "xx", None)
    ]
    clean_rows += [("rare", prose(rng, 900, ["ja", "on", "ei", "se"]))]
    low_quality_texts = [
        *[prose(rng, 200).upper()] * 20,
        " | ".join(rng.sample(WORDS, 100)),
        " ".join(rng.sample(WORDS, 900)),
        " ".join(str(rng.random()) for _ in range(90)),
    ]
    rows = [(*row, True) for row in clean_rows] + [
        ("en", text, False) for text in low_quality_texts
    ]
    result_df = assess_quality(
        make_df(spark, rows, "lang string, text string, sound boolean")
    )
    assert sorted_rows(result_df.select("sound", "kept")) == sorted(
        (row[2], row[2]) for row in rows
    )


def test_predictions_match_held_out_labels(spark, medium):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels")
    )
    references = learn_references(docs_df.join(labels_df, "doc_id", "left_anti"))
    scored_df = assess_quality(docs_df.join(labels_df, "doc_id"), references).where(
        "not base_failed"
    )
    confusion_matrix = Counter(rows_of(scored_df.select("quality", "kept")))
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 19 * confusion_matrix[0, True]


def test_learns_reference_for_each_language_with_enough_documents(spark, rng):
    rows = [(f"l{n:03}", prose(rng, 60)) for n in range(300) for _ in range(5)]
    references = learn_references(make_df(spark, rows, "lang string, text string"))
    assert {ref.language for ref in references if ref.words} == {
        lang for lang, _ in rows
    }


def test_learn_references_ignores_duplicates_in_large_corpus(spark, rng):
    docs_df = make_df(spark, [(prose(rng, 60),) for _ in range(11_000)], "text string")
    assert learn_references(docs_df.union(docs_df)) == learn_references(docs_df)


def test_scoring_plan_has_no_python_udf_or_shuffle(spark, small, capsys):
    docs_df = spark.read.parquet(f"{small}/documents.parquet")
    assess_quality(docs_df).where("kept").explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_applies_only_base_checks_without_references(spark, rng):
    result_df = assess_quality(documents(spark, [(1, prose(rng, 80))]))
    assert rows_of(result_df.select("kept", "char_distance")) == [(True, None)]
    assert rows_of(assess_quality(documents(spark, []))) == []
