"""Remove duplicate runs of lines from a corpus by winnowing over line hashes.

1. Select the line with the minimum hash in each window as a fingerprint. The selection depends only
   on the window, so all occurrences of a sufficiently long run share a fingerprint.
2. Filter the positions to those whose fingerprint occurs more than once.
3. Extend each remaining position over its neighbouring lines to build candidate runs. Each
   candidate is matched only to its first occurrence, which avoids pairwise comparison within a
   fingerprint: a footer on a third of all pages costs no more per occurrence than a rare one.
4. Merge the candidates that have an earlier occurrence into runs and remove them.

Long duplicate passages are also removed, even if they start or end mid-line; see ``passages``.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import arrays
from wickline.llm.arrays import evaluate_once
from wickline.llm.copies import (
    DOCUMENT_KEY_COLUMNS,
    flag_later_duplicates,
    filter_to_duplicate_keys,
    collect_spans_by_document,
)
from wickline.llm.documents import document_key, shuffle_join, join_document_results
from wickline.llm.passages import find_duplicate_passages, remove_passages_from_lines
from wickline.runtime import Store, materialize, scratch_tables


@dataclass(frozen=True)
class RunThreshold:
    """Minimum size of a run to deduplicate: at least ``lines`` lines or ``words`` words."""

    lines: int = 3
    words: int = 5

    def __post_init__(self) -> None:
        if self.lines < 1 or self.words < 1:
            raise ValueError("a run needs at least one line and one word")

    def is_met_by(self, run: list[Column]) -> Column:
        """Check if consecutive hashed lines meet the threshold; null if any is out of bounds."""
        word_count = reduce(add, (line["words"] for line in run))
        return word_count >= (0 if len(run) >= self.lines else self.words)


def _hash_lines(text: Column, max_words: int) -> Column:
    """Return two independent hashes and a word count capped at ``max_words`` per non-blank line."""
    separator = f"[{arrays.WHITESPACE}]+"

    def count_words(line: Column) -> Column:
        reaches_cap = line.rlike(
            f"^(?>{arrays.WORD_PATTERN}+{separator}){{{max_words - 1}}}"
        )
        return F.when(reaches_cap, max_words).otherwise(
            F.size(F.split(line, separator))
        )

    def strip_line(line: Column) -> Column:
        may_be_padded = (line < "!") | arrays.ends_with_whitespace(line)
        return F.when(may_be_padded, arrays.strip_whitespace(line)).otherwise(line)

    lines = F.array_remove(F.transform(arrays.split_lines(text), strip_line), "")
    return F.transform(
        lines,
        lambda line: F.struct(
            F.xxhash64(line).alias("hash"),
            F.xxhash64(F.lit("check"), line).alias("check"),
            count_words(line).alias("words"),
        ),
    )


def _winnow(lines: Column, threshold: RunThreshold) -> Column:
    """Return fingerprint positions. A line's window is the shortest run meeting ``threshold``."""

    def min_hash_position(first_line: Column, start: Column) -> Column:
        run = arrays.get_window_items(lines, start, threshold.lines)
        sort_keys = [
            F.struct(line["hash"].alias("hash"), (start + offset).alias("position"))
            for offset, line in enumerate(run)
        ]
        position = F.when(threshold.is_met_by([first_line]), start)
        for length in range(2, threshold.lines + 1):
            min_key = F.array_min(F.array(*sort_keys[:length]))
            position = position.when(
                threshold.is_met_by(run[:length]), min_key["position"]
            )
        return position

    return F.array_compact(F.array_distinct(F.transform(lines, min_hash_position)))


def _compute_fingerprints(docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return each ``fingerprint`` with its document key, ``position`` and the lines ``around`` it.

    No candidate run contains two lines that each meet the threshold on their own, so the context is
    null on any side where the fingerprint line and its neighbour both do.
    """
    lines = F.col("lines")
    position = F.col("position")
    radius = threshold.lines - 1

    def get_neighbours(step: int) -> list[Column]:
        qualifies = [
            threshold.is_met_by([F.get(lines, i)]) for i in (position, position + step)
        ]
        neighbours = [
            F.get(lines, position + step * (offset + 1)) for offset in range(radius)
        ]
        return [
            F.when(~(qualifies[0] & qualifies[1]), line.dropFields("hash"))
            for line in neighbours
        ]

    context = [
        *reversed(get_neighbours(-1)),
        lines[position].dropFields("hash"),
        *get_neighbours(1),
    ]
    hashed_lines = _hash_lines(F.col("text"), threshold.words)
    return (
        docs.select(document_key().alias("document"), hashed_lines.alias("lines"))
        .withColumn("chosen", _winnow(lines, threshold))
        .select("document", "lines", F.explode_outer("chosen").alias("position"))
        .filter(position.isNotNull())
        .select(
            "document.*",
            lines[position]["hash"].alias("fingerprint"),
            position,
            F.array(*context).alias("around"),
        )
    )


def _build_candidate_runs(
    fingerprints: DataFrame, threshold: RunThreshold
) -> DataFrame:
    """Return runs that contain a fingerprint, meet ``threshold`` and span at most one full window.

    A run is redundant and skipped if it meets the threshold both without its first line and without
    its last: whenever it is a duplicate, so are those two shorter runs, and together they cover it.
    """
    radius = threshold.lines - 1

    def build_candidate(before: int, after: int) -> Column:
        run = [F.col("around")[radius + offset] for offset in range(-before, after + 1)]
        content_hash = F.xxhash64(*(line["check"] for line in run))
        span = arrays.span(F.col("position") - before, F.col("position") + after + 1)
        is_candidate = threshold.is_met_by(run)
        if len(run) > 1:
            is_candidate &= ~(
                threshold.is_met_by(run[1:]) & threshold.is_met_by(run[:-1])
            )
        return F.when(
            is_candidate, F.struct(content_hash.alias("content"), span.alias("span"))
        )

    run_columns = [
        build_candidate(before, after)
        for before in range(radius + 1)
        for after in range(radius + 1 - before)
    ]
    exploded = fingerprints.select(
        *DOCUMENT_KEY_COLUMNS, "fingerprint", F.inline(F.array(*run_columns))
    )
    candidates = exploded.filter(F.col("span").isNotNull())
    return candidates.select("fingerprint", "content", *DOCUMENT_KEY_COLUMNS, "span.*")


def _find_duplicate_lines(
    docs: DataFrame, threshold: RunThreshold, store: Store
) -> DataFrame:
    """Return the ``positions`` to remove per ``document`` key, indexed over non-blank lines."""
    fingerprints = store(_compute_fingerprints(docs, threshold), "line-fingerprints")
    runs = store(
        _build_candidate_runs(
            filter_to_duplicate_keys(fingerprints, "fingerprint", store), threshold
        ),
        "line-runs",
    )
    duplicates = collect_spans_by_document(
        flag_later_duplicates(runs, store).filter("is_later")
    )
    return duplicates.select(
        "document", arrays.spans_to_positions(F.col("spans")).alias("positions")
    )


def _remove_duplicate_text(text: Column, duplicates: Column) -> Column:
    """Return the text without the lines and passages in ``duplicates``, plus removal metadata."""
    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    positions = F.coalesce(duplicates["positions"], F.array())
    passages = duplicates["passages"]

    def non_blank_indices(lines: Column) -> Column:
        return F.filter(
            arrays.window_starts(lines, 1),
            lambda i: lines[i].rlike(arrays.WORD_PATTERN),
        )

    def indices_to_remove(lines: Column) -> Column:
        def duplicate_indices(indices: Column) -> Column:
            return F.transform(positions, lambda i: indices[i])

        def duplicate_or_emptied_indices(indices: Column) -> Column:
            emptied_indices = F.array_except(indices, non_blank_indices(lines))
            return F.sort_array(
                F.array_union(duplicate_indices(indices), emptied_indices)
            )

        combined_indices = evaluate_once(
            evaluate_once(arrays.split_lines(text), non_blank_indices),
            duplicate_or_emptied_indices,
        )
        return F.when(
            passages.isNull(),
            evaluate_once(non_blank_indices(lines), duplicate_indices),
        ).otherwise(combined_indices)

    def build_result(lines: Column, removed_indices: Column) -> Column:
        retained_indices = F.array_except(
            arrays.window_starts(lines, 1), removed_indices
        )
        return F.struct(
            F.concat_ws("\n", F.transform(retained_indices, lambda i: lines[i])).alias(
                "clean_text"
            ),
            arrays.positions_to_spans(removed_indices).alias("removed_runs"),
            F.size(removed_indices).cast("long").alias("n_removed_lines"),
            F.coalesce(passages, empty_spans).alias("removed_passages"),
        )

    unchanged = F.struct(
        text.alias("clean_text"),
        empty_spans.alias("removed_runs"),
        F.lit(0).cast("long").alias("n_removed_lines"),
        empty_spans.alias("removed_passages"),
    )
    lines_without_passages = F.when(
        passages.isNull(), arrays.split_lines(text)
    ).otherwise(remove_passages_from_lines(text, passages))
    cleaned = evaluate_once(
        lines_without_passages,
        lambda lines: evaluate_once(
            indices_to_remove(lines), lambda indices: build_result(lines, indices)
        ),
    )
    return F.when(duplicates.isNull(), unchanged).otherwise(cleaned)


def remove_repeated_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold(), passage_words: int = 50
) -> DataFrame:
    """Remove passages, and runs of lines meeting ``threshold``, that occur earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Lines are compared by
    128 bits of hash, ignoring leading and trailing whitespace. Blank lines are skipped when
    matching and preserved in the output. A passage is ``passage_words`` or more consecutive words,
    separated by any whitespace, and may start or end mid-line. A line that loses all its words is
    removed. Both kinds of duplicate are detected on the original text. Adds ``clean_text``,
    ``removed_runs`` (zero-based line spans, end exclusive), ``n_removed_lines`` and
    ``removed_passages`` (zero-based word spans, end exclusive).

    Null and empty texts are unchanged. Null ids sort first, and a hash of the text breaks ties
    between equal ids. Rows with the same id and text are treated as one document and get the same
    result. Added columns overwrite existing ones of the same name. Empty input gives empty output.
    """
    if passage_words < 1:
        raise ValueError("a passage needs at least one word")
    with scratch_tables(docs.sparkSession) as store:
        with scratch_tables(docs.sparkSession) as line_store:
            lines = store(
                _find_duplicate_lines(docs, threshold, line_store), "later-lines"
            )
        passages = find_duplicate_passages(docs, passage_words, store)
        duplicates = materialize(
            shuffle_join(lines, passages, "document", "full"), "later-copies"
        )
    return join_document_results(
        docs, duplicates, lambda matches: _remove_duplicate_text(F.col("text"), matches)
    )
