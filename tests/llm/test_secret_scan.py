"""Tests for secret scanning. All keys, tokens and passwords are dummy values."""

import base64
import math
import re
from statistics import fmean

from pyspark.sql.functions import col, lit

from tallymart.llm import randomness
from tallymart.llm.secret_scan import find_secrets
from tests.llm.texts import EDGE_CASE_ROWS, assert_columns_pass_through, documents
from tests.support import make_df, rows_of, sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
NAME_PARTS = "get set user buffer index factory request handler default string value list".split()


def brute_force(text: str) -> list[tuple]:
    spans = [
        ("assign", *m.span(2))
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def run_secret_scan(spark, rows) -> list[tuple]:
    findings = rows_of(find_secrets(documents(spark, rows)).select("doc_id", "secrets"))
    return [
        (doc_id, [tuple(span.values()) for span in spans]) for doc_id, spans in findings
    ]


def random_token_detection_rate(spark, tokens: list[str]) -> float:
    findings = run_secret_scan(
        spark, [(n, f"😀 {token}, é") for n, token in enumerate(tokens)]
    )
    return fmean(("random", 2, 2 + len(tokens[n])) in spans for n, spans in findings)


def test_pattern_spans_match_brute_force(spark, rng):
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "😀",
        "\n",
        "abc",
        "AKIA",
    ]
    fragments += ["TEST0000", "0123456789ab", "secret='"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(200)]
    texts += [
        "token=12345 token=123456",
        "AKIA" + "X" * 15,
        "AKIA" + "X" * 16,
        "a" * 23,
        "a" * 24,
    ]
    texts += ["é password=made-up " * 20_000, "f" * 200_000]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = [
        (n, [span for span in spans if span[0] != "random"])
        for n, spans in run_secret_scan(spark, rows)
    ]
    assert sorted_rows(actual) == sorted_rows(
        (n, brute_force(text or "")) for n, text in rows
    )


def test_detects_random_tokens_in_each_encoding(spark, rng):
    for encode in (
        base64.b16encode,
        base64.b32encode,
        base64.b64encode,
        base64.urlsafe_b64encode,
    ):
        tokens = [
            encode(rng.randbytes(rng.randint(20, 60))).decode() for _ in range(100)
        ]
        assert random_token_detection_rate(spark, tokens) >= 0.97


def test_long_token_is_fully_covered_by_contiguous_spans(spark, rng):
    [(_, spans)] = run_secret_scan(
        spark, [(1, " " + base64.b64encode(rng.randbytes(75_000)).decode())]
    )
    starts, ends = zip(*(span[1:] for span in spans if span[0] == "random"))
    assert (*starts, 100_001) == (1, *ends)


def test_rarely_flags_identifiers_paths_or_regular_patterns(spark, rng):
    def sample_parts() -> list[str]:
        return rng.sample(NAME_PARTS, rng.randint(5, 8))

    tokens = [
        "".join(map(str.title, sample_parts())) + str(rng.randint(1, 64))
        for _ in range(100)
    ]
    tokens += [
        sep.join(sample_parts()) + sep + "v2" for sep in "/_-" for _ in range(30)
    ]
    tokens += [
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "A1" * 20,
        "0" * 39 + "a",
        "-" * 40,
    ]
    assert random_token_detection_rate(spark, tokens) <= 0.02


def test_randomness_tests_have_low_false_rejection_rate(spark, rng):
    tokens_df = make_df(
        spark, [(rng.randbytes(32).hex(),) for _ in range(500)], "token string"
    )
    kinds = randomness.infer_encoding(col("token"))["kinds"]
    results = [
        row[0]
        for row in rows_of(
            tokens_df.select(randomness.log_p_values(tokens_df[0], kinds))
        )
    ]
    for log_p in zip(*results):
        assert 0.01 <= fmean(value < math.log(0.05) for value in log_p) <= 0.1


def test_scan_plan_has_no_python_udf_or_shuffle(spark, capsys):
    result_df = find_secrets(
        documents(spark, EDGE_CASE_ROWS).withColumn("secrets", lit(0))
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert_columns_pass_through(result_df)
    assert run_secret_scan(spark, []) == []
