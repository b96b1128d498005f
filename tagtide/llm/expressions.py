"""Column expressions shared by the operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    get,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    transform,
    zeroifnull,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace. A literal replace and split is faster than a regex."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract the leftmost non-overlapping matches of ``pattern``."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the leftmost non-overlapping matches of ``pattern``."""
    return regexp_count(text, lit(pattern)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative ``numbers`` using ``combine``.

    The offset doubles on each pass, for O(n log n) work. Appending to an array in a fold would be O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - offset))))

    def scan(values: Column) -> Column:
        last_step = log2(size(values) + 1).cast("int")
        return aggregate(sequence(lit(0), last_step), values, scan_step)

    return bind(numbers, scan)
