"""Detect credentials in text with regex patterns and randomness tests, using only Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    exp,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallymart.llm import randomness
from tallymart.llm.corpus import or_empty, with_struct_fields
from tallymart.llm.expressions import let, prefix_sums

SECRET_KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Longer tokens, such as embedded files, are tested and reported in chunks.
MAX_TOKEN_LENGTH = 4096
# Plain words and numbers, which are not treated as encoded random bytes.
PLAIN_TOKEN_PATTERN = "^(?:[A-Z]?[a-z_-]+|[A-Z_-]+|[0-9_-]+)$"
# Per-character decrease in the log p-value of a non-random token.
EVIDENCE_PER_CHARACTER = 0.3


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, min_length: int = 20
) -> DataFrame:
    """Add a `secrets` array of spans: `kind`, `start` and exclusive `end`, in 0-based code points.

    Three kinds are regex matches, leftmost and non-overlapping within each kind: "assign" (a value
    of at least six characters assigned to a name such as password), "access" (an access key id) and
    "hex". The fourth, "random", is any token of at least `min_length` characters that passes the
    randomness tests; the expected share of false positives among these is at most
    `false_discovery_rate` per document. Different kinds may overlap. Spans are sorted by start,
    then by kind in the order above. Null and empty texts have no spans.

    Each row is scanned independently in near-linear time, without a shuffle.
    """
    text = or_empty()

    def to_value_span(match: Column) -> Column:
        length = F.length(regexp_extract(match["text"], ASSIGNMENT_PATTERN, 2))
        return match.withField("start", match["end"] - length)

    value_spans = transform(_matches(text, ASSIGNMENT_PATTERN), to_value_span)
    token_pattern = f"{TOKEN_CHARACTER}{{{max(min_length, 2)},{MAX_TOKEN_LENGTH}}}+(?!{TOKEN_CHARACTER})={{0,6}}"
    chunk_pattern = f"{TOKEN_CHARACTER}{{{MAX_TOKEN_LENGTH // 2}}}"
    tokens = _matches(
        text, rf"(?:\G|(?<!{TOKEN_CHARACTER}))(?:{token_pattern}|{chunk_pattern})"
    )
    findings = (
        F.filter(
            value_spans, lambda span: span["end"] - span["start"] >= MIN_ASSIGNED_LENGTH
        ),
        _matches(text, ACCESS_KEY_PATTERN),
        _matches(text, HEX_STRING_PATTERN),
        _filter_by_fdr(tokens, false_discovery_rate),
    )
    ranked = [
        transform(matches, _to_ranked_span(rank))
        for rank, matches in enumerate(findings)
    ]
    secrets = transform(
        sort_array(concat(*ranked)),
        lambda span: struct(
            lit(list(SECRET_KINDS))[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return with_struct_fields(docs, struct(secrets.alias("secrets")))


def chance_of_ordinary(token: Column) -> Column:
    """Return the local false discovery rate: the probability that a token is not random.

    A random token's combined p-value is uniform. A non-random token's is modeled as Beta(a, 1),
    where `a` decays exponentially with token length. With equal priors, a short token therefore
    needs a high p-value, while a long one that is not clearly rejected is almost certainly random.
    """

    def compute_local_fdr(encoding: Column) -> Column:
        log_p = randomness.combine_log_p_values(
            randomness.log_p_values(token, encoding["kinds"])
        )
        odds = exp(log_p + EVIDENCE_PER_CHARACTER * F.length(token))
        return when(encoding.isNull(), 1.0).otherwise(1 / (1 + odds))

    return let(
        when(~token.rlike(PLAIN_TOKEN_PATTERN), randomness.infer_encoding(token)),
        compute_local_fdr,
    )


def _filter_by_fdr(tokens: Column, max_fdr: float) -> Column:
    """Keep likely random tokens, lowest local FDR first, while the mean is at most `max_fdr`."""

    def score_token(token: Column) -> Column:
        local_fdr = let(btrim(token["text"], lit("=")), chance_of_ordinary)
        return struct(
            local_fdr.alias("chance"),
            token["start"].alias("start"),
            token["end"].alias("end"),
        )

    def apply_step_up(sorted_tokens: Column) -> Column:
        return let(
            prefix_sums(sorted_tokens["chance"]),
            lambda sums: F.filter(
                sorted_tokens, lambda _, i: sums[i] <= max_fdr * (i + 1)
            ),
        )

    candidates = F.filter(
        transform(tokens, score_token), lambda token: token["chance"] < 0.5
    )
    return let(sort_array(candidates), apply_step_up)


def _matches(text: Column, pattern: str) -> Column:
    """Return each match's `text`, `start` and `end`, with offsets from match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern)).otherwise(matches)
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(or_empty(match))
        )
        return zip_with(
            matches, F.slice(prefix_sums(lengths), 1, size(matches)), to_span
        )

    def to_span(match: Column, end: Column) -> Column:
        return struct(
            match.alias("text"),
            (end - F.length(match)).alias("start"),
            end.alias("end"),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _to_ranked_span(rank: int) -> Callable[[Column], Column]:
    return lambda match: struct(
        match["start"].alias("start"),
        lit(rank).alias("rank"),
        match["end"].alias("end"),
    )
