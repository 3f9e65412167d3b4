"""Find benchmark passages in training documents by winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum k-gram hash in every window of
words. The selection depends only on the window's words, so two texts that share a window also share
a fingerprint, even though only a third of the k-grams are kept. Each document fingerprint that
matches the benchmark is expanded to its surrounding windows, which are compared word for word. No
shared window is missed, and hash collisions cannot cause false positives.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import arrays
from wickline.llm.documents import (
    document_key,
    join_document_results,
    exclude_documents,
)
from wickline.runtime import materialize

# Matches a sequence of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

_POSITION_MASK = (1 << 31) - 1


def _extract_normalized_words(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return arrays.extract_words(lowercased, ALPHANUMERIC_WORD_PATTERN)


def winnow(words: Column, window: int, gram: int) -> Column:
    """Return the positions of the k-grams (k = ``gram``) with the minimum hash in some window.

    Each position is packed into the low bits of its hash, so ties resolve to the leftmost k-gram.
    """

    def hash_with_position(start: Column) -> Column:
        gram_hash = F.xxhash64(*arrays.get_window_items(words, start, gram))
        return gram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    def get_window_minima(hashes: Column) -> Column:
        return F.transform(
            arrays.window_starts(words, window),
            lambda start: F.least(
                *arrays.get_window_items(hashes, start, window - gram + 1)
            ),
        )

    hashes = F.transform(arrays.window_starts(words, gram), hash_with_position)
    selected_hashes = F.array_distinct(arrays.evaluate_once(hashes, get_window_minima))
    return F.transform(
        selected_hashes, lambda packed: packed.bitwiseAND(_POSITION_MASK).cast("int")
    )


def _compute_fingerprints(
    tokenized_df: DataFrame, window: int, gram: int, short_lengths: list[int]
) -> DataFrame:
    """Return one row per fingerprint of ``words``, with only the context needed to verify a match.

    Benchmark items shorter than a window cannot be winnowed, so all n-grams of that length are kept.
    """
    words = F.col("words")

    def build_scheme(length: int, gram_size: int, positions: Column) -> Column:
        size_fields = F.lit(length).alias("length"), F.lit(gram_size).alias("gram")
        return F.struct(*size_fields, positions.alias("positions"))

    schemes = [build_scheme(window, gram, winnow(words, window, gram))]
    schemes += [
        build_scheme(n, n, arrays.window_starts(words, n)) for n in short_lengths
    ]
    position = F.col("position")
    length = F.col("length")
    context_start = F.greatest(position + F.col("gram") - length, F.lit(0))
    # Use outer generators so that Spark does not repeat the winnowing to filter out empty arrays.
    return (
        tokenized_df.withColumn("schemes", F.array(*schemes))
        .select("owner", "words", F.inline_outer("schemes"))
        .withColumn("position", F.explode_outer("positions"))
        .filter(position.isNotNull())
        .select(
            "owner",
            "length",
            F.xxhash64(F.slice(words, position + 1, F.col("gram")), length).alias(
                "fingerprint"
            ),
            context_start.alias("first"),
            F.slice(words, context_start + 1, position + length - context_start).alias(
                "context"
            ),
        )
    )


def _with_passages(df: DataFrame, words_col: str) -> DataFrame:
    """Explode ``words_col`` into one row per ``length``-word ``passage``, with its ``offset``."""
    offsets = F.sequence(F.lit(0), F.size(words_col) - F.col("length"))
    passage = F.concat_ws(" ", F.slice(words_col, F.col("offset") + 1, F.col("length")))
    return (
        df.withColumn("offset", F.explode(offsets))
        .withColumn("passage", passage)
        .drop(words_col)
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    gram: int = 6,
    max_broadcast_fingerprints: int = 4_000_000,
) -> DataFrame:
    """Return ``hit_spans`` and ``item_ids`` for each ``document`` key matching a benchmark window.

    If the benchmark has at most ``max_broadcast_fingerprints`` fingerprints, they are broadcast and
    only matches are shuffled. Otherwise both sides are shuffled, with the same result.
    """
    if not 0 < gram < window:
        raise ValueError("gram must be positive and shorter than the window")
    items = materialize(
        benchmark.select(
            F.col("item_id").cast("string").alias("owner"),
            _extract_normalized_words(F.col("text")).alias("words"),
        ),
        "benchmark-words",
    )
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window))).filter(
        "length > 0"
    )
    short_items = items.filter(F.col("length") < window)
    short_lengths = sorted(
        row.length for row in short_items.select("length").distinct().collect()
    )
    benchmark_fingerprints = materialize(
        _compute_fingerprints(items, window, gram, [])
        .select("fingerprint")
        .union(short_items.select(F.xxhash64("words", "length")))
        .distinct(),
        "benchmark-fingerprints",
    )
    should_broadcast = benchmark_fingerprints.count() <= max_broadcast_fingerprints
    passages = (
        _with_passages(items, "words")
        .groupBy("passage")
        .agg(F.sort_array(F.collect_set("owner")).alias("item_ids"))
    )

    tokenized_df = docs.select(
        document_key().alias("owner"),
        _extract_normalized_words(F.col("text")).alias("words"),
    )
    candidates = _compute_fingerprints(tokenized_df, window, gram, short_lengths).join(
        benchmark_fingerprints.hint("broadcast" if should_broadcast else "merge"),
        "fingerprint",
    )
    start = F.col("first") + F.col("offset")
    overlaps = (
        _with_passages(candidates, "context")
        .join(materialize(passages, "benchmark-passages"), "passage")
        .groupBy(F.col("owner").alias("document"))
        .agg(
            F.collect_set(arrays.span(start, start + F.col("length"))).alias("windows"),
            F.collect_set("item_ids").alias("item_ids"),
        )
    )
    return overlaps.select(
        "document",
        arrays.positions_to_spans(arrays.spans_to_positions(F.col("windows"))).alias(
            "hit_spans"
        ),
        F.sort_array(F.array_distinct(F.flatten("item_ids"))).alias("item_ids"),
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, **overlap_options: int
) -> DataFrame:
    """Flag the words in each document that match a window in ``benchmark`` (item_id, text).

    Words are sequences of letters and digits, with A to Z lowercased. A window is ``window``
    consecutive words of an item, or the whole item if it is shorter. ``overlap_options`` are passed
    to ``find_overlaps``. Adds ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word positions, end
    exclusive), ``item_ids`` (sorted strings) and ``contaminated``.

    Null or empty text on either side has no words and matches nothing. Rows with a null or
    duplicate ``doc_id`` are each evaluated on their own text. A duplicate ``item_id`` is listed
    once; an item with a null id counts as contamination but is not listed. Added columns overwrite
    existing ones of the same name, and empty input produces an empty result. An empty benchmark
    flags no documents.
    """

    def build_result(overlap: Column) -> Column:
        spans = F.coalesce(overlap["hit_spans"], F.array())
        n_hit = F.aggregate(
            spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        return F.struct(
            n_hit.cast("long").alias("n_hit"),
            spans.alias("hit_spans"),
            F.coalesce(overlap["item_ids"], F.array()).alias("item_ids"),
            overlap.isNotNull().alias("contaminated"),
        )

    overlaps = materialize(
        find_overlaps(docs, benchmark, **overlap_options), "overlaps"
    )
    docs_with_counts = docs.withColumn(
        "n_words", arrays.word_count(F.col("text"), ALPHANUMERIC_WORD_PATTERN)
    )
    return join_document_results(docs_with_counts, overlaps, build_result)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **overlap_options: int
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag, leaving the columns unchanged."""
    overlaps = find_overlaps(docs, benchmark, **overlap_options).select("document")
    return exclude_documents(docs, materialize(overlaps, "overlaps"))
