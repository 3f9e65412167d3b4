"""Column expressions over the words and lines of a text.

Inside a lambda, Spark re-evaluates outer expressions for every element, and ``slice`` copies the
whole array. To keep cost linear in text length, bind arrays with ``evaluate_once`` and index them.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\x0b\x0c\r"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def word_count(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Count the matches of ``pattern``, returning 0 for null text."""
    return F.size(extract_words(text, pattern)).cast("long")


def split_lines(text: Column) -> Column:
    """Split ``text`` on line feeds. Null text yields a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITESPACE))


def ends_with_whitespace(text: Column) -> Column:
    """Check for trailing ASCII whitespace. Unlike trimming, this reads only the last character."""
    return reduce(or_, [text.endswith(char) for char in WHITESPACE])


def window_starts(items: Column, length: int) -> Column:
    """Return the zero-based start position of each sliding window of ``length`` items."""
    last_start = F.size(items) - length
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def get_window_items(items: Column, start: Column, length: int) -> list[Column]:
    """Return ``length`` items starting at ``start``, with null for out-of-bounds positions."""
    return [
        F.get(items, start + offset if offset else start) for offset in range(length)
    ]


def spans_to_positions(spans: Column) -> Column:
    """Expand half-open ``[start, end)`` spans into sorted, distinct positions."""
    positions = F.transform(
        spans, lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    return F.sort_array(F.array_distinct(F.flatten(positions)))


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open span ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into the fewest contiguous spans."""

    def merge_consecutive(values: Column) -> Column:
        first_positions = F.filter(
            values, lambda pos, i: ~F.get(values, i - 1).eqNullSafe(pos - 1)
        )
        last_positions = F.filter(
            values, lambda pos, i: ~F.get(values, i + 1).eqNullSafe(pos + 1)
        )
        return F.zip_with(
            first_positions, last_positions, lambda first, last: span(first, last + 1)
        )

    return evaluate_once(positions, merge_consecutive)
