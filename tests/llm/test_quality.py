"""Tests for line-level cleaning: rules, the loss threshold, and counts versus a Python reference."""

import random
import re
from collections import Counter

from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    make_text,
)
from tests.support import get_executed_plan, collect_records, values
from wickline.llm.quality import QualityRules, clean_lines

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = ("base_failed", "kept", "removed_chars", "removed_lines", "clean_text")


def expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_removed_lines_report_first_failed_rule(spark):
    # Synthetic web page.
    lines = [
        ("Home | News | Sport | Privacy Policy", "navigation"),
        ("  Read more...\r", "navigation"),
        (make_text(80, 1), None),
        ("", None),
        ('She said "enough."', None),
        ("A heading", "punctuation"),
        (make_text(20, 2) + " Write to someone@example.com", None),
        ("Win $$$ now ### today.", "symbols"),
        ("This site uses COOKIES.", "boilerplate"),
        (make_text(50, 3) + " The privacy policy is discussed here.", None),
    ]
    (row,) = collect_records(
        clean_lines(documents(spark, [(1, "\n".join(text for text, _ in lines))]))
    )
    assert row["removed_lines"] == [
        {"line": line_number, "rule": rule}
        for line_number, (_, rule) in enumerate(lines)
        if rule
    ]
    assert row["clean_text"] == "\n".join(text for text, rule in lines if not rule)
    assert row["removed_chars"] == sum(
        len(text.strip()) for text, rule in lines if rule
    )
    assert row["kept"]


def test_quality_thresholds_are_inclusive(spark):
    valid_text = make_text(20, 1)
    repeated_phrase = "a b c d e"
    rows = [
        (1, valid_text + "\n" + "x" * len(valid_text)),
        (2, valid_text + "\n" + "x" * (len(valid_text) + 1)),
        (3, make_text(10, 2)),
        (4, make_text(9, 2)),
        (5, f"{repeated_phrase} {repeated_phrase} {make_text(40, 3)}"),
        (6, f"{repeated_phrase} {repeated_phrase} {make_text(39, 3)}"),
    ]
    results = values(
        clean_lines(documents(spark, rows)), "doc_id", "base_failed", "kept"
    )
    assert [doc_id for doc_id, failed, _ in results if failed] == [4, 6]
    assert [doc_id for doc_id, _, kept in results if kept] == [1, 3, 5]
    lenient_rules = QualityRules(
        max_loss_percent=60, min_words=1, max_repeat_percent=100
    )
    assert all(values(clean_lines(documents(spark, rows), lenient_rules), "kept"))


def test_counts_match_python_reference_on_random_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "a\t", "b ", "b\n", "\n", "é ", "#|", "\r", "\U0001f600 "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(150))) for _ in range(300)]
    for row in collect_records(clean_lines(documents(spark, list(enumerate(texts))))):
        assert tuple(row[name] for name in COUNT_COLUMNS) == expected_counts(
            row["text"]
        )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    result = collect_records(clean_lines(docs))
    assert_preserves_columns(result, docs, COUNT_COLUMNS + RESULT_COLUMNS)
    assert len(result) == docs.count()
    for row in result:
        assert tuple(row[name] for name in COUNT_COLUMNS) == expected_counts(
            row["text"]
        )
        assert row["clean_text"] == row["text"]
        assert row["kept"] == (row["n_words"] >= 10)


def test_plan_has_no_shuffle_or_python_udfs(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(clean_lines(docs)))
