"""Find and remove duplicate passages across the corpus, regardless of line boundaries.

1. Fingerprint every word window by winnowing, so identical windows have identical fingerprints.
   Adjacent windows that select the same anchor form a segment, which is stored as a single row.
2. Filter out segments with a unique fingerprint, as they cannot contain a duplicate window.
3. Mark exact duplicates of earlier segments for removal. This covers the interior of long copies.
4. Compare the remaining segments that still share a fingerprint window by window, to find the
   exact word at which each duplicate passage starts or ends.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import arrays
from wickline.llm.arrays import evaluate_once
from wickline.llm.copies import (
    collect_items_by_document,
    flag_later_duplicates,
    filter_to_duplicate_keys,
    collect_spans_by_document,
)
from wickline.llm.documents import document_key
from wickline.runtime import Store, scratch_tables

# Maximum number of anchor candidates per window. Each candidate costs one comparison.
_MAX_CHOICES = 36
# Skipping to a passage copies the remaining text, so above this count remove words individually.
_SMALL_PASSAGE_COUNT = 16
# In Java regular expressions, the whitespace class is exactly ``arrays.WHITESPACE``.
_INDENT_PATTERN = r"^\s*"
_WORD_WITH_SPACE_PATTERN = r"\S++\s*+"


def _hash_words(text: Column) -> Column:
    """Hash each word. Splitting on a literal space is much cheaper than matching a regex."""
    has_other_whitespace = reduce(
        or_, [text.contains(char) for char in arrays.WHITESPACE if char not in " \n"]
    )
    normalized = F.when(
        has_other_whitespace, F.regexp_replace(text, r"[\x09-\x0D]", " ")
    ).otherwise(F.replace(text, F.lit("\n"), F.lit(" ")))
    hashes = F.transform(F.split(normalized, " "), lambda word: F.xxhash64(word))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))


def _hash_word_window(start: Column, length: Column | int) -> Column:
    return F.xxhash64(F.slice("hashes", start + 1, length))


def _is_outranked(offset: int) -> Column:
    """Check if the word at ``offset`` from ``anchor`` has a lower hash; ties go to the leftmost."""
    other_hash = F.get("hashes", F.col("anchor") + offset)
    anchor_hash = F.col("rank")
    return other_hash <= anchor_hash if offset < 0 else other_hash < anchor_hash


def _anchor_extent(direction: int, limit: int) -> Column:
    """Count consecutive words in ``direction``, up to ``limit``, that do not outrank the anchor."""
    extent = F.when(F.lit(False), 0)
    for distance in range(limit):
        extent = extent.when(_is_outranked(direction * (distance + 1)), distance)
    return extent.otherwise(limit)


def _split_into_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Return one row per segment, fingerprinted on words that all of its windows contain.

    A window's anchor is the minimum of its leading hashes. Instead of scanning every window, find
    the nearest lower hash on both sides of each word, which takes a few comparisons on average. The
    word is the anchor of every window whose candidates lie between those two positions.
    """
    num_candidates = min(max(window_size * 3 // 4, 1), _MAX_CHOICES)
    anchor = F.col("anchor")
    start = F.col("start")
    end = F.col("end")
    max_offset = num_candidates - 1

    def is_half_range_min(direction: int) -> Column:
        conditions = [
            ~_is_outranked(direction * (distance + 1))
            for distance in range(num_candidates // 2)
        ]
        return reduce(and_, conditions, F.lit(True))

    segment_start = F.greatest(anchor - _anchor_extent(-1, max_offset), F.lit(0))
    segment_end = F.least(
        anchor + _anchor_extent(1, max_offset) + (window_size - max_offset),
        F.size("hashes"),
    )
    # Generators stop Spark from re-evaluating their input for a filter. They also split the
    # generated code into methods that are small enough to be compiled.
    return (
        texts.select("document", _hash_words(F.col("text")).alias("hashes"))
        .select(
            "document", "hashes", F.posexplode_outer("hashes").alias("anchor", "rank")
        )
        .filter(is_half_range_min(-1) | is_half_range_min(1))
        .withColumn("start", F.explode(F.array(segment_start)))
        .withColumn("end", F.explode(F.array(segment_end)))
        .filter(end - start >= window_size)
        .select(
            _hash_word_window(anchor, window_size - max_offset).alias("fingerprint"),
            _hash_word_window(start, end - start).alias("content"),
            "document.*",
            start,
            end,
        )
    )


def _explode_windows(
    texts: DataFrame, segments: DataFrame, window_size: int
) -> DataFrame:
    """Explode ``segments`` into one row per window."""
    start = F.col("start")
    segments_by_doc = collect_items_by_document(
        segments, F.struct("fingerprint", "start", "end")
    )
    return (
        texts.join(segments_by_doc.hint("shuffle_hash"), "document")
        .select("document", "items", _hash_words(F.col("text")).alias("hashes"))
        .select("document", "hashes", F.inline("items"))
        .withColumn("start", F.explode(F.sequence(start, F.col("end") - window_size)))
        .select(
            "fingerprint",
            _hash_word_window(start, window_size).alias("content"),
            "document.*",
            start,
            (start + window_size).alias("end"),
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: arrays.span(first["start"], last["end"]),
    )


def find_duplicate_passages(
    docs: DataFrame, window_size: int, store: Store
) -> DataFrame:
    """Return ``passages`` per ``document`` key: word spans of windows that occurred earlier."""
    texts = docs.select(document_key().alias("document"), "text")
    with scratch_tables(docs.sparkSession) as temp_store:
        segments = temp_store(_split_into_segments(texts, window_size), "stretches")
        candidates = temp_store(
            filter_to_duplicate_keys(segments, "fingerprint", temp_store),
            "shared-stretches",
        )
        flagged_segments = store(
            flag_later_duplicates(candidates, temp_store), "marked-stretches"
        )
    with scratch_tables(docs.sparkSession) as temp_store:
        unresolved_segments = filter_to_duplicate_keys(
            flagged_segments.filter("NOT is_later"), "fingerprint", temp_store
        )
        windows = temp_store(
            _explode_windows(texts, unresolved_segments, window_size), "windows"
        )
        candidates = store(
            filter_to_duplicate_keys(windows, "content", temp_store), "shared-windows"
        )
    duplicate_spans = collect_spans_by_document(
        flagged_segments.unionByName(flag_later_duplicates(candidates, store)).filter(
            "is_later"
        )
    )
    return duplicate_spans.select(
        "document", _merge_spans(F.col("spans")).alias("passages")
    )


def _count_kept_and_removed_words(passages: Column) -> Column:
    """Count the words since the previous passage (``kept``) and in each passage (``gone``)."""

    def count_words(span: Column, i: Column) -> Column:
        num_kept = span["start"] - F.coalesce(F.get(passages, i - 1)["end"], F.lit(0))
        return F.struct(
            num_kept.alias("kept"), (span["end"] - span["start"]).alias("gone")
        )

    return F.transform(passages, count_words)


def _remove_words_individually(text: Column, counts: Column) -> Column:
    """Remove each passage word and its trailing whitespace, stopping at the first newline."""

    def build_removal_mask(count: Column) -> Column:
        num_kept = count["kept"]
        num_removed = count["gone"]
        return F.concat(
            F.array_repeat(F.lit(False), num_kept),
            F.array_repeat(F.lit(True), num_removed),
        )

    def apply_mask(word: Column, is_removed: Column) -> Column:
        line_breaks = F.when(word.contains("\n"), F.substr(word, F.instr(word, "\n")))
        return F.when(is_removed, line_breaks).otherwise(word)

    words = arrays.extract_words(text, _WORD_WITH_SPACE_PATTERN)
    remaining = F.zip_with(
        words, F.flatten(F.transform(counts, build_removal_mask)), apply_mask
    )
    return F.concat_ws("", F.regexp_extract(text, _INDENT_PATTERN, 0), remaining)


def _remove_word_runs(text: Column, counts: Column) -> Column:
    """Like ``_remove_words_individually``, but use one regex match per kept or removed run."""

    def make_state(output: Column, remaining: Column) -> Column:
        return F.struct(output.alias("done"), remaining.alias("rest"))

    def extract_line_breaks(removed_text: Column) -> Column:
        indents = F.transform(
            F.split(removed_text, "\n"),
            lambda line: F.regexp_extract(line, _INDENT_PATTERN, 0),
        )
        return F.concat_ws("\n", indents)

    def consume(state: Column, pattern: Column, *, keep: bool) -> Column:
        def advance(match: Column) -> Column:
            remaining = F.substr(
                state["rest"].cast("binary"), F.octet_length(match) + 1
            ).cast("string")
            return make_state(
                F.concat(state["done"], match if keep else extract_line_breaks(match)),
                remaining,
            )

        return evaluate_once(
            F.regexp_extract_all(state["rest"], pattern, 0)[0], advance
        )

    def build_run_pattern(count: Column) -> Column:
        return F.concat(
            F.lit(f"^(?:{_WORD_WITH_SPACE_PATTERN}){{"),
            count.cast("string"),
            F.lit("}+"),
        )

    def skip_passage(acc: Column, count: Column) -> Column:
        state_at_passage = consume(acc, build_run_pattern(count["kept"]), keep=True)
        return evaluate_once(
            state_at_passage,
            lambda state: consume(state, build_run_pattern(count["gone"]), keep=False),
        )

    initial_state = make_state(F.lit(""), F.make_valid_utf8(text))
    state_after_indent = evaluate_once(
        initial_state, lambda state: consume(state, F.lit(_INDENT_PATTERN), keep=True)
    )
    return F.aggregate(
        counts,
        state_after_indent,
        skip_passage,
        lambda state: F.concat(state.done, state.rest),
    )


def remove_passages_from_lines(text: Column, passages: Column) -> Column:
    """Return the lines of ``text`` without the words in ``passages`` or their trailing whitespace.

    A line with at least one remaining word keeps its leading and trailing whitespace.
    """

    def restore_trailing_whitespace(line: Column, cleaned_line: Column) -> Column:
        whitespace = F.lit(arrays.WHITESPACE)
        suffix = F.substr(line, F.length(F.rtrim(line, whitespace)) + 1)
        suffix = F.when(arrays.ends_with_whitespace(line), suffix).otherwise("")
        return F.when(line == cleaned_line, line).otherwise(
            F.concat(F.rtrim(cleaned_line, whitespace), suffix)
        )

    counts = _count_kept_and_removed_words(passages)
    cleaned_text = F.when(
        F.size(passages) <= _SMALL_PASSAGE_COUNT, _remove_word_runs(text, counts)
    )
    cleaned_text = cleaned_text.otherwise(_remove_words_individually(text, counts))
    return F.zip_with(
        arrays.split_lines(text),
        arrays.split_lines(cleaned_text),
        restore_trailing_whitespace,
    )
