import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallymart.llm.staging import stage
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    replace_random_words,
    prose,
)
from tests.support import make_df, rows_of, sorted_rows


@pytest.fixture
def item(spark, rng, tmp_path) -> str:
    text = prose(rng, 30)
    benchmark_df = make_df(spark, [(1, text)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return text


def test_each_stage_processes_previous_stage_output(spark, rng, tmp_path, item):
    clean_texts = [prose(rng, 120) for _ in range(12)]
    texts = [f"{text}\nAll rights reserved" for text in clean_texts]
    texts += [
        replace_random_words(rng, clean_texts[0], 1),
        f"{prose(rng, 60)} {item}",
        prose(rng, 120).upper(),
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (1, texts[1]), *EDGE_CASE_ROWS]
    ).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(0), "kept": lit("theirs")}
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(
            [doc_id for doc_id, in sorted_rows(docs_df.select("doc_id"))]
        )
    valid_ids = sorted([1, *range(14)])
    assert ids_by_stage == [valid_ids, valid_ids, [*range(12), 13], list(range(12))]
    expected = [(n, text, len(text), "theirs") for n, text in enumerate(clean_texts)]
    assert sorted_rows(docs_df.select("doc_id", "text", "n_chars", "kept")) == expected
    assert_columns_pass_through(docs_df)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert sorted_rows(pieces_df.select("doc_id").distinct()) == [
        (n,) for n in range(12)
    ]


@pytest.mark.usefixtures("item")
def test_returns_no_rows_when_all_documents_are_filtered_out(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path))) == []
