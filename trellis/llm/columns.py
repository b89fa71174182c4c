"""Column expressions that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z as a-z and every other character as it is."""
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once per row however often `use` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def word_hashes(words: Column) -> Column:
    """The 64-bit hash of each word."""
    return F.transform(words, lambda word: F.xxhash64(word))


def run_hashes(hashes: Column, length: int) -> Column:
    """The hash of each run of `length` elements of an array column or variable; none if it is shorter."""
    return over_windows(hashes, length, lambda elements: F.xxhash64(*elements))


def over_windows(array: Column, width: int, combine: Callable[[list[Column]], Column]) -> Column:
    """`combine` applied to the elements of each window of `width` elements.

    Elements are fetched one by one: slicing would copy the whole array for every window.
    """
    starts = F.when(F.size(array) >= width, F.sequence(F.lit(0), F.size(array) - width)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: combine([F.get(array, i + k) for k in range(width)]))


def without_columns(df: DataFrame, names: set[str]) -> list[Column]:
    """All columns of `df` but those called like one of `names` in any case."""
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in names]
