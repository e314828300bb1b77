"""Column expression helpers for working with array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    ceil,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` or its lambdas reuse it."""
    return transform(array(value), lambda x: body(x))[0]


def indexes(count: Column) -> Column:
    """Return an array of the integers in [0, `count`)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Apply `func` to each array element and return the sum as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of an array.

    Appending to an array copies it, so a plain fold would be O(n^2). Instead, add the array to
    itself shifted by 1, 2, 4 and so on (a Hillis-Steele scan), which takes O(log n) passes.
    """

    def add_shifted(acc: Column, exponent: Column) -> Column:
        shift = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - shift), lit(0)))

    def scan(array_col: Column) -> Column:
        num_passes = ceil(log2(size(array_col) + 1)).cast("int")
        return aggregate(indexes(num_passes), array_col, add_shifted)

    return let(values, scan)


def count_occurrences(values: Column, value: Column) -> Column:
    """Count the occurrences of `value` in an array."""
    return size(values) - size(array_remove(values, value))
