"""Quality filtering: remove non-prose lines, then evaluate each document by how much was removed.

Documents are evaluated independently, in one projection of built-in functions with no shuffle.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import arrays
from wickline.llm.arrays import evaluate_once
from wickline.llm.documents import with_struct_fields

# Characters that are common in markup and spam, and rare in prose.
SYMBOL = r"[#*$%&|<>]"
# Terminal punctuation, followed by any closing quotes and brackets.
SENTENCE_END = r"""[.!?…。！？؟।]["'”’»)\]]*"""
# Separators between the entries of a menu or a breadcrumb trail.
MENU_SEPARATOR = r"[|•·›]| [>»/] "
# Link captions that often make up a whole line, in lower case.
MENU_CAPTIONS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next",
    "previous",
    "read more",
    "back to top",
    "skip to content",
    "contact us",
    "share this",
)
# Phrases from legal notices, consent banners and placeholders, in lower case.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality filters.

    A line is removed under the first of these rules that it fails:

    - ``navigation``: it is one of ``menu_captions``, or has two or more menu separators and
      averages at most ``menu_entry_chars`` characters per entry;
    - ``boilerplate``: it has at most ``notice_chars`` characters and contains one of the
      ``boilerplate_phrases``;
    - ``symbols``: over ``max_symbol_percent`` of its characters are symbols;
    - ``punctuation``: it lacks terminal punctuation. A paragraph (``paragraph_chars`` or longer)
      passes if it contains any sentence ending, because prose can end in an address or a link.

    A document is rejected if it has fewer than ``min_words`` words, if over ``max_repeat_percent``
    of them fall in windows of ``repeat_window`` words that repeat within it, or if the removed
    lines account for over ``max_loss_percent`` of the characters in its lines.
    """

    menu_captions: tuple[str, ...] = MENU_CAPTIONS
    menu_entry_chars: int = 25
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_chars: int = 200
    max_symbol_percent: int = 10
    paragraph_chars: int = 80
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_loss_percent: int = 50


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule a stripped line fails, or null if it passes or is empty."""

    def apply_rules(num_chars: Column) -> Column:
        num_separators = F.regexp_count(line, F.lit(MENU_SEPARATOR))
        is_menu = evaluate_once(
            num_separators,
            lambda n: (n >= 2) & (num_chars <= (n + 1) * rules.menu_entry_chars),
        )
        is_short = num_chars <= rules.notice_chars
        is_caption = F.lower(F.btrim(line, F.lit(".!…"))).isin(*rules.menu_captions)
        has_boilerplate = evaluate_once(
            F.lower(line),
            lambda lowercased: reduce(
                or_, map(lowercased.contains, rules.boilerplate_phrases), F.lit(False)
            ),
        )
        num_symbols = F.regexp_count(line, F.lit(SYMBOL)).cast("long")
        ends_sentence = F.substring(line, -8, 8).rlike(f"{SENTENCE_END}$")
        is_paragraph = (num_chars >= rules.paragraph_chars) & line.rlike(
            f"{SENTENCE_END} "
        )
        return (
            F.when(num_chars == 0, F.lit(None).cast("string"))
            .when(is_menu | (is_short & is_caption), "navigation")
            .when(is_short & has_boilerplate, "boilerplate")
            .when(100 * num_symbols > rules.max_symbol_percent * num_chars, "symbols")
            .when(~(ends_sentence | is_paragraph), "punctuation")
        )

    return evaluate_once(F.length(line).cast("long"), apply_rules)


def repeated_word_count(words: Column, window_size: int) -> Column:
    """Count the words covered by windows of ``window_size`` words that occur more than once."""

    def count_covered(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_window, next_window = (
                F.get(sorted_windows, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        starts = F.filter(sorted_windows, is_duplicate)["start"]
        spans = F.transform(
            starts, lambda start: arrays.span(start, start + window_size)
        )
        return F.size(arrays.spans_to_positions(spans))

    def count_repeated(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            evaluate_once(F.sort_array(indexed_windows), count_covered)
        )

    windows = F.transform(
        arrays.window_starts(words, window_size),
        lambda start: F.concat_ws(
            " ", *arrays.get_window_items(words, start, window_size)
        ),
    )
    return evaluate_once(windows, count_repeated).cast("long")


def _compute_text_metrics(text: Column, rules: QualityRules) -> Column:
    """Compute metrics on the original text, before any lines are removed."""
    non_blank_lines = F.filter(
        arrays.split_lines(text), lambda line: line.rlike(arrays.WORD_PATTERN)
    )
    num_duplicates = evaluate_once(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    return evaluate_once(
        arrays.extract_words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            arrays.word_count(text, SYMBOL).alias("n_symbols"),
            num_duplicates.cast("long").alias("n_dup_lines"),
            repeated_word_count(words, rules.repeat_window).alias("n_repeat_words"),
        ),
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column, line_number: Column) -> Column:
        return evaluate_once(
            arrays.strip_whitespace(line),
            lambda stripped: F.struct(
                line_number.alias("number"),
                line.alias("text"),
                F.length(stripped).alias("chars"),
                first_failed_rule(stripped, rules).alias("rule"),
            ),
        )

    return F.transform(arrays.split_lines(text), evaluate_line)


def _total_chars(lines: Column) -> Column:
    return F.aggregate(
        lines["chars"],
        F.lit(0).cast("long"),
        lambda total, num_chars: total + num_chars,
    )


def _evaluate_document(
    text: Column, metrics: Column, lines: Column, rules: QualityRules
) -> Column:
    passed_lines = F.filter(lines, lambda line: line["rule"].isNull())
    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    removals = F.transform(
        failed_lines,
        lambda line: F.struct(line["number"].alias("line"), line["rule"].alias("rule")),
    )
    is_too_short = metrics["n_words"] < rules.min_words
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    exceeds_max_loss = 100 * _total_chars(
        failed_lines
    ) > rules.max_loss_percent * _total_chars(lines)
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return F.struct(
        *(metrics[name].alias(name) for name in metric_names),
        (is_too_short | is_repetitive).alias("base_failed"),
        (~(is_too_short | is_repetitive | exceeds_max_loss)).alias("kept"),
        _total_chars(failed_lines).alias("removed_chars"),
        removals.alias("removed_lines"),
        F.when(text.isNotNull(), F.concat_ws("\n", passed_lines["text"])).alias(
            "clean_text"
        ),
    )


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove the lines that fail ``rules`` and flag which documents pass the quality filter.

    Adds these columns:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier line) and ``n_repeat_words``, all counted before cleaning;
    - ``base_failed``: the document is too short or too repetitive;
    - ``kept``: it is neither, and the removed text does not exceed ``max_loss_percent``;
    - ``removed_chars``, ``removed_lines`` (zero-based line number and rule) and ``clean_text``.

    Blank lines are preserved. Null or empty text has counts of 0, is not kept, and passes through
    to ``clean_text``. Only ``text`` is read, so null ids and duplicate rows get no special handling.
    Added columns overwrite existing columns of the same name. Empty input gives an empty result.
    """
    text = F.col("text")
    result = evaluate_once(
        _compute_text_metrics(text, rules),
        lambda metrics: evaluate_once(
            _evaluate_lines(text, rules),
            lambda lines: _evaluate_document(text, metrics, lines, rules),
        ),
    )
    return with_struct_fields(docs, result)
