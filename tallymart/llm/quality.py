"""Quality filtering by fixed heuristics and distance from a language reference. Spark SQL only.

Words are delimited by ASCII whitespace. A text is compared with a language by the Jensen-Shannon
distance on two histograms: character classes, and the language's most common words. The word
histogram has two extra bins: symbol-only words, which no language uses, and all other words.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_prepend,
    array_remove,
    array_union,
    btrim,
    coalesce,
    collect_list,
    concat,
    desc,
    element_at,
    explode,
    flatten,
    from_json,
    greatest,
    length,
    lit,
    log2,
    median,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallymart.llm.corpus import or_empty, with_struct_fields
from tallymart.llm.expressions import WHITE_SPACE, indexes, let, total
from tallymart.llm.staging import stage
from tallymart.operators.joins import skew_join
from tallymart.operators.ranking import top_per_group
from tallymart.storage.tables import scratch_scope

SYMBOLS = "#*$%&|<>"
# Non-whitespace character classes. Characters that match none of them form one extra class.
CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\p{L}",
    r"\p{N}",
    ".,;:'\"()\\-‐-‟、。，",
)
# A language's most common words are short, so longer words share a single count.
SHORT_WORD = 6
# Titles and other short fragments are not representative of a language's prose.
MIN_REFERENCE_BYTES = 200
SYMBOL_WORD = rf"(?<!\S)[^\s{''.join(CHARACTER_CLASSES)}]+(?!\S)"
REFERENCES_SCHEMA = (
    "array<struct<language: string, characters: array<double>, words: array<string>, "
    "word_shares: array<double>>>"
)


@dataclass(frozen=True)
class LanguageReference:
    """Expected relative frequencies of a language's character classes and most common words."""

    language: str
    characters: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.22
    max_word_distance: float = 0.3
    # Short texts have noisy histograms, so each squared distance limit grows by noise / word count.
    char_noise: float = 5.0
    word_noise: float = 7.0
    # Histogram checks are skipped for texts with fewer words than this.
    min_histogram_words: int = 30


def learn_references(
    docs: DataFrame, common_words: int = 20, min_docs: int = 5
) -> list[LanguageReference]:
    """Build references for the languages in the `lang` column from all prose-like documents.

    A null or missing `lang` is treated as the language "". Texts are deduplicated and character
    frequencies are medians, so the result is robust to heavy duplication and to a minority of
    low-quality texts. Every language with at least `min_docs` distinct texts gets a reference.
    """
    texts = docs.select(_language(docs).alias("language"), or_empty().alias("text"))
    texts = texts.where(octet_length("text") >= MIN_REFERENCE_BYTES)
    texts = texts.withColumn("content", xxhash64("language", "text"))
    char_counts = texts.select(
        "language", "content", _character_counts(F.col("text")).alias("counts")
    )
    with scratch_scope():
        text_stats = stage(
            char_counts.groupBy(char_counts.columns).agg(F.count("*").alias("copies"))
        )
        language_stats = _median_shares(text_stats, min_docs).collect()
        texts = texts.where(
            F.col("language").isin([row.language for row in language_stats])
        )
        words_by_language = defaultdict(list)
        for row in _most_common_words(
            _deduplicate_texts(texts, text_stats), common_words
        ):
            words_by_language[row.language].append(row)
    references = []
    for language, _, shares in language_stats:
        word_rows = words_by_language[language]
        char_shares = [share / (sum(shares) or 1) for share in shares]
        words = [row.word for row in word_rows]
        word_shares = [row.share for row in word_rows]
        references.append(LanguageReference(language, char_shares, words, word_shares))
    return references


def _median_shares(text_stats: DataFrame, min_docs: int) -> DataFrame:
    """Return `language`, `docs` and median character class `shares`, by `docs` descending."""
    return (
        text_stats.select("language", posexplode(_normalize_counts(F.col("counts"))))
        .groupBy("language", "pos")
        .agg(median(F.round("col", 3)).alias("share"), F.count("*").alias("docs"))
        .where(F.col("docs") >= min_docs)
        .groupBy("language", "docs")
        .agg(sort_array(collect_list(struct("pos", "share")))["share"].alias("shares"))
        .orderBy(desc("docs"), "language")
    )


def _deduplicate_texts(texts: DataFrame, text_stats: DataFrame) -> DataFrame:
    """Deduplicate texts, applying `distinct` only to those known to have duplicates."""
    duplicate_keys = stage(text_stats.where(F.col("copies") > 1).select("content"))
    unique_texts = skew_join(texts, duplicate_keys, "content", "left_anti")
    return unique_texts.unionByName(
        skew_join(texts, duplicate_keys, "content", "left_semi").distinct()
    )


def _most_common_words(texts: DataFrame, top_n: int) -> list[Row]:
    """Return `language`, `word` and `share` for each language's top words, most frequent first.

    Texts with low lexical diversity are excluded because they would distort the frequencies.
    """
    tokenized = texts.withColumn("words", _split_words(F.col("text")))
    is_diverse = size(array_distinct("words")) >= 3 * sqrt(size("words"))
    counts = (
        tokenized.select("language", explode(when(is_diverse, F.col("words"))))
        .groupBy(
            "language", when(length("col") <= SHORT_WORD, F.col("col")).alias("word")
        )
        .agg(F.count("*").alias("n"))
    )
    is_alphabetic = F.col("word").rlike(r"^[\p{L}\p{M}]+$")
    # Also add every count to an empty-string sentinel, which holds the total and so ranks first.
    group_keys = array_compact(array(lit(""), when(is_alphabetic, F.col("word"))))
    counts = counts.select("language", "n", explode(group_keys).alias("word"))
    counts = counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
    top_words = top_per_group(counts, ["language"], [desc("n"), "word"], top_n + 1)
    share = F.col("n") / F.max("n").over(Window.partitionBy("language"))
    rows = top_words.withColumn("share", share).where(F.col("word") != "").collect()
    return sorted(rows, key=lambda row: row.rank)


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a `kept` flag to every row.

    Adds `n_words`; `word_chars`, the code points in those words; `n_symbols`; `n_dup_lines`, the
    non-blank lines that duplicate an earlier line; and `n_repeat_words`, the words covered by a
    repeated trigram. `base_failed` flags texts with too few words, including null and empty texts,
    or too many repeated words.

    `char_distance` and `word_distance` range from 0 to 1. They are measured against the reference
    for `lang`, falling back to the best match if that reference is missing or its limits are
    exceeded, so a wrong label never causes a rejection. For a labelled language with no reference,
    only the character distance is checked. Both distances are null and ignored if the text is very
    short or there are no references.

    References are learned from `docs` by default. If they are provided, no shuffle is needed.
    """
    if references is None:
        references = learn_references(docs)
    references_col = from_json(
        lit(json.dumps([asdict(ref) for ref in references])), REFERENCES_SCHEMA
    )
    vocabulary = sorted({word for ref in references for word in ref.words})
    text, language = or_empty(), _language(docs)

    def compute_metrics(words: Column, char_counts: Column) -> Column:
        def count_symbols(pattern: str) -> Column:
            has_no_symbols = element_at(char_counts, -1) == 0
            return when(has_no_symbols, 0).otherwise(regexp_count(text, lit(pattern)))

        common_text = array_join(
            F.filter(words, lambda word: word.isin(vocabulary)), "  "
        )
        profile = struct(
            size(words).alias("size"),
            char_counts.alias("characters"),
            concat(lit(" "), common_text, lit(" ")).alias("common"),
            count_symbols(SYMBOL_WORD).alias("symbol_words"),
        )
        best_match = let(
            profile,
            lambda col: _best_reference_match(col, language, references_col, rules),
        )
        lines = F.filter(
            split(text, "\n"), lambda line: btrim(line, lit(WHITE_SPACE)) != ""
        )
        counts = {
            "n_words": size(words),
            "word_chars": total(char_counts),
            "n_symbols": count_symbols(f"[{SYMBOLS}]"),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_trigram_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()],
            when(size(words) >= rules.min_histogram_words, best_match).alias("fit"),
        )

    def apply_rules(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        best_match = metrics["fit"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        base_failed = (n_words < rules.min_words) | is_repetitive
        return (
            metrics.dropFields("fit")
            .withField("base_failed", base_failed)
            .withField(
                "kept", ~base_failed & coalesce(best_match["excess"] <= 1, lit(True))
            )
            .withField("char_distance", best_match["char_distance"])
            .withField("word_distance", best_match["word_distance"])
        )

    features = struct(
        _split_words(text).alias("words"), _character_counts(text).alias("characters")
    )
    metrics_col = let(
        features, lambda col: compute_metrics(col["words"], col["characters"])
    )
    return with_struct_fields(docs, let(metrics_col, apply_rules))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    divergence = (
        total(zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))) / 2
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _best_reference_match(
    profile: Column, language: Column, references: Column, rules: QualityRules
) -> Column:
    """Return the distances to the matched reference and `excess`, above 1 if either is too high."""
    n_words = profile["size"]
    char_counts = profile["characters"]
    common_text = profile["common"]
    char_limit = sqrt(rules.max_char_distance**2 + rules.char_noise / n_words)
    lacks_reference = (language != "") & ~array_contains(
        references["language"], language
    )
    word_limit = when(
        ~lacks_reference, sqrt(rules.max_word_distance**2 + rules.word_noise / n_words)
    )

    def build_histogram(word_shares: Column, symbol_share: Column) -> Column:
        return let(
            array_append(word_shares, symbol_share),
            lambda shares: array_append(shares, greatest(1 - total(shares), lit(0.0))),
        )

    def compute_word_share(word: Column) -> Column:
        padded_word = concat(lit(" "), word, lit(" "))
        matched_bytes = octet_length(common_text) - octet_length(
            replace(common_text, padded_word, lit(""))
        )
        return matched_bytes / octet_length(padded_word) / n_words

    def score_reference(reference: Column) -> Column:
        word_shares = transform(reference["words"], compute_word_share)
        distances = array(
            jensen_shannon_distance(
                _normalize_counts(char_counts), reference["characters"]
            ),
            jensen_shannon_distance(
                build_histogram(word_shares, profile["symbol_words"] / n_words),
                build_histogram(reference["word_shares"], lit(0.0)),
            ),
        )
        return let(
            distances,
            lambda pair: struct(
                greatest(pair[0] / char_limit, pair[1] / word_limit).alias("excess"),
                pair[0].alias("char_distance"),
                pair[1].alias("word_distance"),
            ),
        )

    def find_best_match(candidates: Column) -> Column:
        return array_min(transform(candidates, score_reference))

    label_match = find_best_match(
        F.filter(references, lambda ref: ref["language"] == language)
    )
    return let(
        label_match,
        lambda col: when(col["excess"] <= 1, col).otherwise(
            find_best_match(references)
        ),
    )


def _language(docs: DataFrame) -> Column:
    return or_empty(F.col("lang").cast("string")) if "lang" in docs.columns else lit("")


def _split_words(text: Column) -> Column:
    for space_char in WHITE_SPACE[1:]:
        text = replace(text, lit(space_char), lit(" "))
    return array_remove(split(text, " "), "")


def _character_counts(text: Column) -> Column:
    """Count code points per character class, removing each counted class to shorten later scans."""

    def count_classes(chars: Column, classes: Sequence[str]) -> Column:
        if not classes:
            return array(length(chars))
        return let(
            regexp_replace(chars, f"[{classes[0]}]+", ""),
            lambda remaining: array_prepend(
                count_classes(remaining, classes[1:]), length(chars) - length(remaining)
            ),
        )

    for space_char in WHITE_SPACE:
        text = replace(text, lit(space_char), lit(""))
    return let(text, lambda stripped: count_classes(stripped, CHARACTER_CLASSES))


def _normalize_counts(counts: Column) -> Column:
    return let(
        counts, lambda arr: transform(arr, lambda n: n / greatest(total(arr), lit(1.0)))
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicates adjacent. Integers sort fastest, so the first pass packs each trigram's
    hash into the high bits and its position into the low bits. Only the few trigrams with matching
    hashes are then sorted by their text.
    """

    def find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
        def select_adjacent_duplicates(ordered: Column) -> Column:
            pair_starts = F.filter(
                indexes(size(ordered) - 1),
                lambda i: key(ordered[i]) == key(ordered[i + 1]),
            )
            duplicate_indexes = array_union(
                pair_starts, transform(pair_starts, lambda i: i + 1)
            )
            return transform(duplicate_indexes, lambda i: ordered[i])

        return let(sort_array(values), select_adjacent_duplicates)

    def pack_trigram(i: Column) -> Column:
        return shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), 32) + i

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            array_join(F.slice(words, pos + 1, 3), " ").alias("words"), pos.alias("at")
        )

    candidates = find_duplicates(
        transform(indexes(size(words) - 2), pack_trigram), lambda n: shiftright(n, 32)
    )
    starts = find_duplicates(
        transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )["at"]
    return size(
        array_distinct(flatten(transform(starts, lambda i: sequence(i, i + 2))))
    )
