"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ba ko mi ne su ta ri lo ve da pu ze fo gi ña rö".split()
WORDS = [
    "".join(parts) for count in (2, 3, 4) for parts in product(SYLLABLES, repeat=count)
]
ENGLISH_STOPWORDS = "the of and to a in is that it for".split()
GERMAN_STOPWORDS = "der die und den von zu das mit sich des".split()

# Covers null and duplicate IDs, duplicate rows, and null, empty, blank and non-Latin text.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\r\x0b\x0c"),
    (None, "a row without an id"),
    (None, None),
    (-4, "the same row twice"),
    (-4, "the same row twice"),
    (-4, "and its id once more"),
    (-5, "😀 日本語のテキスト\x00 é́ x"),
]
# Column names that could collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "_row",
    "row",
    "row_key",
    "text_key",
    "_lane",
    "key",
    "group",
    "count",
    "a.b",
]


def prose(
    rng: random.Random, num_words: int, stopwords: list[str] = ENGLISH_STOPWORDS
) -> str:
    """Generate random text with skewed word frequencies and about one-third stopwords."""

    def sample_word() -> str:
        if rng.random() < 0.33:
            return stopwords[int(len(stopwords) * rng.random() ** 2)]
        return WORDS[int(len(WORDS) * rng.random() ** 3)]

    return " ".join(sample_word() for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows and append `COLLIDING_COLUMNS`."""
    docs_df = make_df(spark, rows, "doc_id long, text string")
    return docs_df.select("*", *[lit(7).alias(name) for name in COLLIDING_COLUMNS])


def assert_columns_pass_through(result_df: DataFrame) -> None:
    """Assert that column names are unique and `COLLIDING_COLUMNS` are passed through unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert set(
        result_df.select(*[f"`{name}`" for name in COLLIDING_COLUMNS]).first()
    ) == {7}
