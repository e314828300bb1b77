"""Statistical tests of whether a token is random over its encoding's alphabet. Spark SQL only.

P-values are represented as natural logarithms to avoid underflow on long non-random tokens.
"""

import math
import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_repeat,
    cbrt,
    coalesce,
    exp,
    instr,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from tallymart.llm.expressions import indexes, let, count_occurrences, total

DIGITS = string.digits
UPPER = string.ascii_uppercase
LOWER = string.ascii_lowercase
# Alphabets used to encode secret keys, smallest first, each split into its character classes.
ENCODINGS = {
    "hex": (DIGITS, LOWER[:6]),
    "upper hex": (DIGITS, UPPER[:6]),
    "base32": (UPPER, DIGITS[2:8]),
    "base36": (DIGITS, LOWER),
    "upper base36": (DIGITS, UPPER),
    "base62": (DIGITS, UPPER, LOWER),
    "base64": (UPPER, LOWER, DIGITS, "+/"),
    "base64url": (UPPER, LOWER, DIGITS, "-_"),
}


def infer_encoding(token: Column) -> Column:
    """Return the smallest matching encoding's `name` and character classes (`kinds`), or null."""
    return coalesce(
        *[
            when(
                token.rlike(f"^[{re.escape(''.join(char_classes))}]+$"),
                struct(lit(name).alias("name"), lit(list(char_classes)).alias("kinds")),
            )
            for name, char_classes in ENCODINGS.items()
        ]
    )


def log_p_values(token: Column, char_classes: Column) -> Column:
    """Return an array of log p-values, one per test, for a token of at least two characters.

    In order: chi-squared uniformity over character classes, chi-squared uniformity over the
    alphabet, a runs test on character classes, and lag-1 serial correlation of the symbols.
    """
    alphabet = array_join(char_classes, "")
    class_probs = transform(
        char_classes, lambda chars: length(chars) / length(alphabet)
    )

    def get_class_index(char: Column) -> Column:
        return (
            array_position(
                transform(char_classes, lambda chars: chars.contains(char)), True
            )
            - 1
        )

    def decode(characters: Column) -> Column:
        return struct(
            transform(characters, lambda char: instr(alphabet, char) - 1).alias(
                "symbols"
            ),
            transform(characters, get_class_index).alias("kinds"),
            length(alphabet).alias("base"),
            class_probs.alias("shares"),
        )

    def run_tests(decoded: Column) -> Column:
        return array(
            _uniformity_log_p(decoded["kinds"], decoded["shares"]),
            _uniformity_log_p(
                decoded["symbols"], array_repeat(1 / decoded["base"], decoded["base"])
            ),
            _runs(decoded["kinds"], decoded["shares"]),
            _serial_correlation_log_p(decoded["symbols"], decoded["base"]),
        )

    return let(let(regexp_extract_all(token, lit("."), 0), decode), run_tests)


def combine_log_p_values(log_p: Column) -> Column:
    """Combine an array of log p-values into one using Fisher's method."""
    return let(
        log_p, lambda values: _chi_squared_log_sf(-2 * total(values), 2 * size(values))
    )


def _uniformity_log_p(values: Column, probs: Column) -> Column:
    def chi_squared_term(prob: Column, value: Column) -> Column:
        expected = prob * size(values)
        return F.pow(count_occurrences(values, value) - expected, 2) / expected

    return _chi_squared_log_sf(
        total(transform(probs, chi_squared_term)), size(probs) - 1
    )


def _runs(class_ids: Column, probs: Column) -> Column:
    n_pairs = size(class_ids) - 1
    n_transitions = size(
        F.filter(indexes(n_pairs), lambda i: class_ids[i] != class_ids[i + 1])
    )
    sum_p2 = total(probs, lambda p: p * p)
    sum_p3 = total(probs, lambda p: p * p * p)
    variance = n_pairs * sum_p2 * (1 - sum_p2) + 2 * (n_pairs - 1) * (
        sum_p3 - sum_p2 * sum_p2
    )
    return _two_sided_log_p((n_transitions - n_pairs * (1 - sum_p2)) / sqrt(variance))


def _serial_correlation_log_p(symbols: Column, base: Column) -> Column:
    n_pairs = size(symbols) - 1
    mean = (base - 1) / 2
    variance = (base * base - 1) / 12
    product_sum = total(
        indexes(n_pairs), lambda i: (symbols[i] - mean) * (symbols[i + 1] - mean)
    )
    return _two_sided_log_p(product_sum / variance / sqrt(n_pairs))


def _chi_squared_log_sf(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared log survival function using Wilson and Hilferty (1931)."""
    variance = 2 / (9 * dof)
    return _normal_log_sf((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _two_sided_log_p(z: Column) -> Column:
    return least(math.log(2) + _normal_log_sf(F.abs(z)), lit(0.0))


def _normal_log_sf(z_score: Column) -> Column:
    """Approximate the standard normal log survival function.

    Uses the approximation of Börjesson and Sundberg (1979), which is within 0.3% everywhere.
    """

    def log_sf(z: Column) -> Column:
        scale = (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51)) * math.sqrt(2 * math.pi)
        log_tail = -z * z / 2 - log(scale)
        return when(z >= 0, log_tail).otherwise(log1p(-exp(log_tail)))

    return let(z_score, log_sf)
